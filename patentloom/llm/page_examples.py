"""Synthetic labelled pages in common site layouts, for use when no training data is available.

Pages contain random text and use one of three markup styles: semantic tags, `div` elements with
descriptive class names, or opaque class names.
"""

import html
from collections.abc import Iterator

from patentloom.llm.block_features import ROLE_WORDS
from patentloom.llm.filler import RandomTextGenerator

_SEMANTIC_TAGS = {
    "content": "article|article|main",
    "header": "header",
    "menu": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def generate_labelled_pages(
    count: int = 900, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield (html, main text) for `count` synthetic pages."""
    rng = RandomTextGenerator(seed)
    for _ in range(count):
        writer = _PageWriter(rng, rng.pick("semantic|semantic|named|named|opaque"))
        yield writer.page(), "\n".join(writer.main_blocks)


class _PageWriter:
    def __init__(self, rng: RandomTextGenerator, style: str):
        self._filler, self._style = rng, style
        self._paragraph_tag = rng.pick("p|p|p|p|p|p|p|div")
        self._headline = rng.words(2, 10).capitalize() + rng.pick("||.|?")
        self.main_blocks: list[str] = []

    def page(self) -> str:
        rng, sample_sections = self._filler, self._some
        main_column = self._article() + sample_sections(
            0.35, self._social, self._comments, self._advert
        )
        if rng.chance(0.3):
            main_column = self._part("content", main_column)
        columns = [main_column, sample_sections(0.5, self._sidebar)]
        rng.shuffle(columns)
        body = "".join(columns)
        if rng.chance(0.4):
            body = f'<div class="{rng.pick("container|row|wrap|has-sidebar")}">{body}</div>'
        top = sample_sections(
            0.55, self._notice, self._header, self._menu, self._advert
        )
        bottom = sample_sections(
            0.3, self._form, self._notice, self._advert
        ) + sample_sections(0.9, self._footer)
        site_name = rng.word()
        title = rng.choice(
            [self._headline, f"{self._headline} - {site_name}", rng.word()]
        )
        return f"<html><head><title>{title}</title></head><body>{top}{body}{bottom}</body></html>"

    def _some(self, probability: float, *renderers) -> str:
        return "".join(
            render() for render in renderers if self._filler.chance(probability)
        )

    def _part(self, role: str, inner_html: str) -> str:
        """Wrap a section in this page's markup style; every style uses some opaque class names."""
        rng = self._filler
        if self._style == "opaque" or role != "content" and rng.chance(0.1):
            return f'<div class="x{rng.randint(0, 99)}">{inner_html}</div>'
        if self._style == "semantic" and role in _SEMANTIC_TAGS:
            tag = rng.pick(_SEMANTIC_TAGS[role])
            return f"<{tag}>{inner_html}</{tag}>"
        tag = rng.pick("div|div|div|section" if "<" in inner_html else "div|div|p")
        return f'<{tag} class="{rng.choice(ROLE_WORDS[role].split())}">{inner_html}</{tag}>'

    def _main(self, tag: str, text: str) -> str:
        self.main_blocks.append(text)
        words = html.escape(text).split()
        if tag != "h1" and len(words) > 1 and self._filler.chance(0.2):
            link_index = self._filler.randrange(len(words))
            words[link_index] = f'<a href="/">{words[link_index]}</a>'
        return f"<{tag}>{' '.join(words)}</{tag}>"

    def _article(self) -> str:
        rng = self._filler
        header = self._some(
            0.9, lambda: self._main(rng.pick("h1|h1|h1|h2"), self._headline)
        )
        if self._style != "opaque":
            header += self._some(0.25, lambda: self._part("meta", rng.words(2, 6)))
        if rng.chance(0.2):
            header = self._part("header", header)
        if rng.chance(0.15):
            tag = rng.pick("div|section")
            passages = [self._passage(3) for _ in range(rng.randint(2, 5))]
            body = "".join(f"<{tag}>{passage}</{tag}>" for passage in passages)
        else:
            body = self._passage(16)
        if rng.chance(0.3):
            body = (
                self._part("content", body) if rng.chance(0.5) else f"<div>{body}</div>"
            )
        footer = self._some(0.1, self._social, self._footer, self._comments, self._form)
        return self._part("content", header + body + footer)

    def _passage(self, max_extra_blocks: int) -> str:
        count = min(self._filler.choice([0, 1, 3, 6, 10, 16]), max_extra_blocks)
        return self._paragraph() + "".join(self._article_piece() for _ in range(count))

    def _paragraph(self) -> str:
        rng = self._filler
        edge_cases = [
            rng.words(1, 3).capitalize() + ".",
            rng.words(1, 30),
            rng.sentences(1, 1),
        ]
        edge_cases.append(
            f"{rng.words(2, 9)} {rng.pick('cookies|subscribe|©')} {rng.word()}."
        )
        text = rng.choice(edge_cases) if rng.chance(0.4) else rng.sentences(1, 7)
        return self._main(self._paragraph_tag, text)

    def _article_piece(self) -> str:
        rng = self._filler
        if rng.chance(0.7):
            return self._paragraph()
        if rng.chance(0.05 if self._style == "opaque" else 0.3):
            return rng.choice(
                [self._advert, self._advert, self._sidebar, self._notice]
            )()
        outer_tag, tag = rng.pick(
            " h2| h3| pre|ul li|ol li|blockquote p|tr td|section p"
        ).split(" ")
        texts = [rng.words(1, 12) for _ in range(rng.randint(1, 5) if outer_tag else 1)]
        inner_html = "".join(self._main(tag, text) for text in texts)
        return f"<{outer_tag}>{inner_html}</{outer_tag}>" if outer_tag else inner_html

    def _links(self, max_words: int) -> str:
        rng = self._filler
        texts = [rng.words(1, max_words) for _ in range(rng.randint(1, 7))]
        links = [f'<a href="/">{text}</a>' for text in texts]
        if rng.chance(0.3):
            return " | ".join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _blurb(self, prefix: str = "", most_sentences: int = 2) -> str:
        rng = self._filler
        text = f"{prefix * rng.chance(0.5)} {rng.sentences(1, most_sentences)}"
        return f"<p>{text}</p>" if rng.chance(0.5) else text

    def _heading(self) -> str:
        return self._some(0.6, lambda: f"<h3>{self._filler.words(1, 3)}</h3>")

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        tag = self._filler.pick("div|div|p|h1|h2")
        site_name = f"<{tag}>{self._filler.words(1, 3).title()}</{tag}>"
        return self._part(
            "header", site_name + self._some(0.4, self._blurb, self._menu)
        )

    def _footer(self) -> str:
        return self._part("footer", self._some(0.4, self._menu) + self._blurb("©", 3))

    def _sidebar(self) -> str:
        inner_html = self._links(8) + self._some(
            0.5, lambda: self._blurb(most_sentences=5)
        )
        return self._part("sidebar", self._heading() + inner_html)

    def _social(self) -> str:
        return self._part("social", self._links(1))

    def _advert(self) -> str:
        return self._part("advert", self._blurb("Sponsored", 3))

    def _notice(self) -> str:
        return self._part("notice", self._blurb("We use cookies."))

    def _form(self) -> str:
        field = f"<label>{self._filler.word()}</label><input> <button>Send</button>"
        return self._part("form", self._heading() + self._blurb("Subscribe") + field)

    def _comments(self) -> str:
        rng, comments = self._filler, []
        tag = rng.pick("div|li|article" if self._style == "semantic" else "div|li")
        for _ in range(rng.randint(1, 5)):
            author = f"<div>{rng.words(1, 2).title()}</div>"
            comments.append(f"<{tag}>{author}{self._blurb(most_sentences=5)}</{tag}>")
        return self._part("comments", self._heading() + "".join(comments))
