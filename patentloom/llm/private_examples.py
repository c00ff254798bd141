"""Synthetic labelled lines with PII and hard negatives, for use when no training data is available.

All names, numbers and keys are randomly generated.
"""

import string
from collections.abc import Iterator

from patentloom.llm.filler import RandomTextGenerator
from patentloom.llm.private_patterns import Span, passes_luhn
from patentloom.llm.private_segments import GIVEN_NAMES, iban_remainder

# (entity kind, prefixes, templates), with alternatives separated by "|". In a template, "#" is a
# digit and a name in braces is a `_TemplateValues` key. An empty kind marks a negative example.
_TEMPLATES = [
    (
        "email",
        "||mail |contact: ",
        "{w}@{w}.{tld}|{w}.{w}@{w}.{w}.{tld}|{w}.##@{w}#.{w}.{tld}",
    ),
    (
        "email",
        "||write to ",
        "{w}_{w}##@{w}-{w}.{tld}|{Given}.{W}@{w}.{tld}|{w}+{w}@{w}.{w}",
    ),
    (
        "email",
        "|mail ",
        "{w} [at] {w} [dot] {tld}|{w}(at){w}.{tld}|{w} at {w} dot {tld}",
    ),
    (
        "email",
        "|to ",
        "{given}@{w}.{tld}|{given} [at] {w} [dot] {tld}|{given} at {w} dot {tld}",
    ),
    ("ip", "||from |host ", "{ip}|{ip}|{ip}|{v6}:{v6}|2001:db8::{hex4}|fe80::{v6}"),
    ("card", "||card ", "{card}"),
    (
        "phone",
        "||call |Tel: ",
        "+# (###) ###-####|+## ## #### ####|+###########|+#-###-###-####",
    ),
    ("phone", "||phone ", "(###) ###-####|###-###-####|###.###.####|+## # ## ## ## ##"),
    (
        "phone",
        "call |Tel. |phone: |call me at ",
        "0### ######|0# ## ## ## ##|##########|###-####",
    ),
    (
        "name",
        "|||by |Dear ",
        "{Given} {W}|{Given} {W}|{Given} {L}. {W}|{Given} {W}-{W}",
    ),
    ("name", "Mr. |Dr. |Mrs. |Frau |Prof. ", "{W}|{W} {W}|{Given} {W}"),
    ("name", "my name is |Name: |signed |Regards, |Dear ", "{W} {W}|{Given} {Given}"),
    ("name", "my name is |My name is |Name: |Dear |Regards, ", "{Given}|{Given}|{W}"),
    ("name", "my name is |Name: ", "{given}|{GIVEN}|{GIVEN} {WORD}"),
    ("address", "||at ", "{n} {W} {Street}|{n} {W} {W} {Street}|{n} {Given} {Street}"),
    (
        "address",
        "|lives at ",
        "{n} {W} {Street}, {W}, {L}{L} #####|{n} rue {W}|Calle {W} {n}",
    ),
    ("birth_date", "born |born on |DOB: |date of birth: ", "{date}"),
    ("national_id", "||SSN |social security number: ", "###-##-####"),
    ("account", "||IBAN |IBAN: ", "{account}"),
    (
        "secret",
        'token = "|api_key=|password: |Bearer |secret: \'|KEY = "',
        "{hex}|{key}|{w}{W}##",
    ),
    ("secret", "||key ", "AKIA{caps}|ghp_{key}|sk-{key}|sk_live_{key}"),
    (
        "secret",
        'password: |Password: |pwd=|SECRET=|token = "',
        "{w}{w}|{W}{w}{W}|{letters}",
    ),
    ("secret", "password is |api_key=|Bearer ", "{letters}|{W}{letters}|{w}{W}##"),
    (
        "secret",
        "||key ",
        "ghp_{letters}|sk-{W}{letters}|xoxb-{w}-{w}-{key}|AKIA{LETTERS}",
    ),
    (
        "",
        "",
        "key is {w}|password is {w}|secret is {w}|key={w}|key: {w}|Contact {W}|Dear {w}",
    ),
    (
        "",
        "",
        "the key {w}|a secret {w}|password {w}|name {w}|the name is {w}|{w}: {w}|{w}={w}",
    ),
    (
        "",
        "",
        "{w}. {W} {w}|{w} is {w}|{w} is {W}|{w} at {w}|{w} at {w}. {W}|{w}. {W}, a {w}. {W}",
    ),
    ("", "", "{list}|{list}|{list}|{W}, {W}, {W}, {W}, {W}, {W}, {W}, {W}"),
    (
        "",
        "||page |in ",
        "{n}|19##|20##|#.#|##.##|#,###|#,###,###|##%|$##.##|##:##|##:##:##|#/##",
    ),
    (
        "",
        "||",
        "#####|########|##########|19##-20##|{n} {n} {n}|{n}, {n}, {n}|{n} {W}|{W} {n}",
    ),
    ("", "||on |since ", "{date}"),
    (
        "",
        "||version |section ",
        "#.#|#.#.#|v#.##.#|{L}{L} {L}{L}-{L}{L} #.#|#|{w}#|{L}##",
    ),
    (
        "",
        "||order |ISBN |invoice ",
        "{not_card}|978-#-###-#####-#|{L}{L}-######|3##.###.9##.##",
    ),
    ("", "|commit |checksum |sha ", "{hex}|{hex4}{hex4}-{hex4}-{hex4}"),
    (
        "",
        "||the |in ",
        "{W} {W}|{W} {W} {W}|{W} {W}, {w} #|{L}{L}{L} {W} {W} {W}|The {W}|{W} The",
    ),
    (
        "",
        "||",
        "@{w}|{w} @ {n}|{w} dot {w}|http://{w}.{tld}/{w}/####|{W} {L}. {W}|+#|+## {w}",
    ),
]


def generate_labelled_lines(
    count: int = 2500, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield (text, spans) for `count` lines, each with one or two entities or hard negatives."""
    rng = RandomTextGenerator(seed)
    template_values = _TemplateValues(rng)
    for _ in range(count):
        noise = rng.pick("|||||||!!|***|###|%%%|&&&|$$$") or " |" * rng.chance(0.05)
        text, spans = _generate_prose(rng, noise, 0), []
        for _ in range(rng.choice([1, 1, 2])):
            kind, prefixes, templates = rng.choice(_TEMPLATES)
            text += rng.pick(prefixes)
            entity = template_values.fill(rng.pick(templates))
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(entity)))
            quote = text[-1] if text.endswith(("'", '"')) else ""
            text += f"{entity}{quote}{rng.pick('||||.|,|)')}{noise} {_generate_prose(rng, noise, 1)}"
        yield (text[: spans[-1].end] if spans and rng.chance(0.15) else text), spans


def _generate_prose(rng: RandomTextGenerator, noise: str, min_words: int) -> str:
    words = rng.words(min_words, 4)
    cased = rng.choice([words, words, words, words.capitalize(), words.upper()])
    return "".join(f"{word}{rng.pick('||||||,|.')}{noise} " for word in cased.split())


class _TemplateValues:
    """Random values for template placeholders, looked up by `str.format_map`."""

    def __init__(self, rng: RandomTextGenerator):
        self._filler = rng
        self._makers = {
            "w": lambda: rng.words(1, 1),
            "W": lambda: rng.word().capitalize(),
            "WORD": lambda: rng.word().upper(),
            "L": lambda: rng.choice(string.ascii_uppercase),
            "n": lambda: str(rng.randint(1, 10 ** rng.randint(1, 4))),
            "Given": lambda: rng.choice(GIVEN_NAMES).capitalize(),
            "given": lambda: rng.choice(GIVEN_NAMES),
            "GIVEN": lambda: rng.choice(GIVEN_NAMES).upper(),
            "Street": lambda: rng.pick("Street|St|Avenue|Ave|Road|Lane|Drive|Blvd"),
            "tld": lambda: rng.pick("com|org|net|edu"),
            "ip": lambda: ".".join(str(rng.randrange(256)) for _ in range(4)),
            "hex4": lambda: f"{rng.randrange(2**16):04x}",
            "v6": lambda: self.fill("{hex4}:{hex4}:#:{hex4}"),
            "hex": lambda: rng.randbytes(rng.choice([16, 20, 32])).hex(),
            "key": lambda: self._signs(string.ascii_letters, rng.randint(20, 40)),
            "letters": lambda: "".join(rng.choices(string.ascii_lowercase, k=20)),
            "LETTERS": lambda: "".join(rng.choices(string.ascii_uppercase, k=16)),
            "list": lambda: self.fill(
                rng.pick(" |, |. ").join([rng.pick("{W}|{W}|{WORD}|{w}|{L}|{n}")] * 8)
            ),
            "caps": lambda: self._signs(string.ascii_uppercase, 16),
            "date": lambda: self.fill(
                rng.pick("19##-0#-1#|0#/1#/19##|1#.0#.19##|1# March 19##|May #, 19##")
            ),
            "card": lambda: self._long_number(True),
            "not_card": lambda: self._long_number(False),
            "account": self._account,
        }

    def __getitem__(self, name: str) -> str:
        return self._makers[name]()

    def fill(self, template: str) -> str:
        chars = (
            self._filler.choice(string.digits) if char == "#" else char
            for char in template
        )
        return "".join(chars).format_map(self)

    def _signs(self, letters: str, length: int) -> str:
        return "".join(self._filler.choices(letters + string.digits, k=length))

    def _grouped(self, chars: str, separators: str) -> str:
        groups = [chars[start : start + 4] for start in range(0, len(chars), 4)]
        return self._filler.pick(separators).join(groups)

    def _long_number(self, is_card: bool) -> str:
        prefix = self.fill("#" * self._filler.choice([14, 15, 15]))
        numbers = [
            prefix + digit
            for digit in string.digits
            if passes_luhn(prefix + digit) == is_card
        ]
        return self._grouped(self._filler.choice(numbers), "|| |-")

    def _account(self) -> str:
        country, bban_length = self._filler.pick("DE 18|FR 23|ES 20|NL 14").split()
        bban = self.fill("#" * int(bban_length))
        check_digits = 98 - iban_remainder(f"{country}00{bban}")
        return self._grouped(f"{country}{check_digits:02}{bban}", "| ")
