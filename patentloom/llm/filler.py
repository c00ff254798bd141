"""Synthetic text for generated training examples, so models learn structure rather than topics."""

import random

_SYLLABLES = "ba co di en fa gi ho ir ju ka le mo nu or pe qui ra si tu ul ve wa xe yo zé".split()
_STOP_WORDS = "a and at by de der el for in is la of on the to und was with".split()


class RandomTextGenerator(random.Random):
    """A seeded generator of random choices, words and sentences."""

    def chance(self, probability: float) -> bool:
        """Return True with the given probability."""
        return self.random() < probability

    def pick(self, options: str) -> str:
        """Return a random option from a pipe-delimited string."""
        return self.choice(options.split("|"))

    def word(self) -> str:
        """Generate a pseudo-word of 1 to 4 random syllables."""
        return "".join(self.choices(_SYLLABLES, k=self.randint(1, 4)))

    def words(self, min_count: int, max_count: int) -> str:
        """Generate between `min_count` and `max_count` space-separated lowercase words."""
        count = self.randint(min_count, max_count)
        return " ".join(
            self.choice(_STOP_WORDS) if self.chance(0.3) else self.word()
            for _ in range(count)
        )

    def sentences(self, min_count: int, max_count: int) -> str:
        """Generate between `min_count` and `max_count` sentences of 1 to 20 words each."""
        count = self.randint(min_count, max_count)
        return " ".join(f"{self.words(1, 20).capitalize()}." for _ in range(count))
