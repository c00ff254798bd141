"""Extract DOM and text features for classifying leaf blocks as article content or boilerplate."""

import re
from bisect import bisect
from collections import Counter, defaultdict
from typing import NamedTuple

from patentloom.llm.dom import Block, Element, Page

# Tag names and keywords in class, id and role attributes that identify each page region.
ROLE_WORDS = {
    "content": "article body content entry main post prose story text",
    "meta": "author byline date dateline meta tags timestamp",
    "header": "banner branding header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs menu nav navbar navigation pager pagination toc toolbar",
    "footer": "colophon contentinfo copyright foot footer legal",
    "sidebar": "aside complementary popular rail recommended related side sidebar trending widget",
    "social": "follow share sharing social",
    "form": "button fieldset form label login newsletter search signup subscribe",
    "notice": "alert consent cookie cookies dialog disclaimer gdpr modal notice paywall popup",
    "advert": "ad ads adsbygoogle advert advertisement advertising promo sponsor sponsored",
    "comments": "comment commentlist comments discussion disqus replies reply respond responses",
}
_ROLE_BY_WORD = {
    word: role for role, words in ROLE_WORDS.items() for word in words.split()
}
_ARTICLE_ROLES = ("", "content", "header")
_ROLE_PRECEDENCE = {role: rank for rank, role in enumerate(ROLE_WORDS)}

_NAME_ATTRIBUTE_PATTERN = re.compile(
    r"""(?<![\w-])(?:class|id|role|itemprop)\s*=\s*("[^"]*|'[^']*|\S*)""", re.I
)
_NAME_PATTERN = re.compile("[A-Za-z0-9]+")
# A generated name such as "c1ad4f" may contain a keyword by chance.
_HASHED_NAME_PATTERN = re.compile("[0-9][A-Za-z]")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden|\shidden(?:=|\s*$)"
)
_BOILERPLATE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|advertisement|sponsored|sign up|subscribe|read more|share this"
)
_WORD_COUNT_BINS = (2, 4, 8, 16, 32, 64)
_SHARE_BINS = (0.01, 0.3, 0.6, 0.9)
_LEAD_CHARS, _LEAD_WEIGHT = 200, 10


class _Ancestry(NamedTuple):
    features: frozenset[str] = frozenset()
    nearest_role: str = ""
    in_content: bool = False
    in_clutter: bool = False
    in_core: bool = False
    in_story: bool = False
    is_boxed: bool = False


def extract_block_features(page: Page) -> list[list[str]]:
    """Return a feature list for each block on the page."""
    layout = _Layout(page)
    return [layout.features(index, block) for index, block in enumerate(page.blocks)]


def _get_declared_role(element: Element) -> str:
    """Return the role indicated by an element's tag and attributes, or "" if there is none."""
    if not element.attributes:
        return "" if element.tag == "body" else _ROLE_BY_WORD.get(element.tag, "")
    if element.tag in ("html", "body"):
        return ""
    if _HIDDEN_PATTERN.search(element.attributes):
        return "notice"
    names = _NAME_PATTERN.findall(
        " ".join([element.tag, *_NAME_ATTRIBUTE_PATTERN.findall(element.attributes)])
    )
    words = _NAME_WORD_PATTERN.findall(
        " ".join(name for name in names if not _HASHED_NAME_PATTERN.search(name))
    )
    roles = filter(None, (_ROLE_BY_WORD.get(word.lower()) for word in words))
    return max(roles, key=_ROLE_PRECEDENCE.get, default="")


class _Layout:
    """The distribution of a page's text across its DOM tree.

    The core is the element whose direct child blocks have the most non-link text, excluding
    declared boilerplate. Text just after the headline is upweighted so that a long comment does not
    outweigh a short article. The story is the lowest common ancestor of the core and the headline.
    """

    def __init__(self, page: Page):
        self._title = page.title
        self._chars = Counter()
        self._link_chars = Counter()
        for block in page.blocks:
            self._chars[block.holder] += len(block.text)
            self._link_chars[block.holder] += block.link_chars
        for element in reversed(page.elements):
            self._chars[element.parent] += self._chars[element]
            self._link_chars[element.parent] += self._link_chars[element]

        headline_scores = [self._headline_merit(block) for block in page.blocks]
        self._headline = (
            headline_scores.index(max(headline_scores))
            if any(headline_scores)
            else None
        )
        headline_ancestors = set(
            _path_to_root(page.blocks[self._headline].holder)
            if any(headline_scores)
            else ()
        )
        roles = {
            element: self._role(element, headline_ancestors)
            for element in page.elements
        }
        in_boilerplate = {None: False}
        for element, role in roles.items():
            in_boilerplate[element] = (
                in_boilerplate[element.parent] or role not in _ARTICLE_ROLES
            )
        candidate_blocks = {
            index: block
            for index, block in enumerate(page.blocks)
            if not in_boilerplate[block.holder]
        }
        core, self._usual_look = self._core_and_its_look(candidate_blocks)
        story = next(
            (
                ancestor
                for ancestor in _path_to_root(core)
                if ancestor in headline_ancestors
            ),
            core,
        )

        self._ancestries = {None: _Ancestry()}
        for element, role in roles.items():
            inherited = self._ancestries[element.parent]
            self._ancestries[element] = _Ancestry(
                (
                    inherited.features | {f"in={element.tag}", f"role={role}"}
                    if role
                    else inherited.features
                ),
                role or inherited.nearest_role,
                inherited.in_content or role == "content",
                in_boilerplate[element],
                inherited.in_core or element is core,
                inherited.in_story or element is story,
                inherited.is_boxed or inherited.in_core and element.tag == "div",
            )
        reference_nodes = [core, *headline_ancestors]
        self._declares_content = any(
            self._ancestries[node].in_content for node in reference_nodes
        )

    def features(self, index: int, block: Block) -> list[str]:
        ancestry = self._ancestries[block.holder]
        text = block.text
        element = block.holder.block
        tag = element.tag
        container = element.parent or element
        if ancestry.in_clutter:
            zone = "clutter"
        elif self._declares_content:
            zone = "content" if ancestry.in_content else "outside"
        else:
            zone = "undeclared"
        relative_position = (
            None if self._headline is None else max(-1, min(index - self._headline, 1))
        )
        link_density_bin = bisect(_SHARE_BINS, block.link_chars / len(text))
        container_link_density_bin = bisect(
            _SHARE_BINS, self._link_chars[container] / self._chars[container]
        )
        word_count_bin = bisect(_WORD_COUNT_BINS, text.count(" ") + 1)
        is_boilerplate_text = len(text) < 200 and bool(
            _BOILERPLATE_PATTERN.search(text.lower())
        )
        return [
            *sorted(ancestry.features),
            f"zone={zone}",
            f"tag={zone},{tag}",
            f"path={container.tag},{tag}",
            f"nearest={ancestry.nearest_role}",
            f"core={zone},{ancestry.in_core},{ancestry.in_story}",
            f"headline={zone},{relative_position}",
            f"usual={zone},{ancestry.in_story},{_markup_signature(block) == self._usual_look}",
            f"boxed={zone},{ancestry.is_boxed}",
            f"links={link_density_bin},{tag == 'p'}",
            f"links_around={container_link_density_bin}",
            f"words={word_count_bin}",
            f"sentence={text[-1] in '.!?。'}",
            f"stock={is_boilerplate_text}",
        ]

    def _role(self, element: Element, headline_ancestors: set[Element]) -> str:
        """Return the role, ignoring boilerplate names like "has-sidebar" on headline ancestors."""
        role = _get_declared_role(element) if self._chars[element] else ""
        if element in headline_ancestors and role not in _ARTICLE_ROLES:
            return "content" if element.tag in ("article", "main") else ""
        return role

    def _core_and_its_look(
        self, candidate_blocks: dict[int, Block]
    ) -> tuple[Element | None, tuple | None]:
        scores = Counter()
        signature_chars = defaultdict(Counter)
        lead_remaining = _LEAD_CHARS
        for index, block in candidate_blocks.items():
            chars = len(block.text) - block.link_chars
            container = block.holder.block.parent
            lead_chars = (
                min(chars, lead_remaining)
                if self._headline is not None and index > self._headline
                else 0
            )
            scores[container] += chars + _LEAD_WEIGHT * lead_chars
            signature_chars[container][_markup_signature(block)] += chars
            lead_remaining -= lead_chars
        core = max(scores, key=scores.get, default=None)
        return core, max(
            signature_chars[core], key=signature_chars[core].get, default=None
        )

    def _headline_merit(self, block: Block) -> int:
        """Score a headline candidate by its overlap with the page title, with a bonus for `h1`."""
        tag = block.holder.block.tag
        prefix = block.text[:200]
        is_candidate = tag in ("h1", "h2", "h3", "div") and not block.link_chars
        matches_title = (
            self._title.startswith(prefix)
            or tag == "h1"
            and self._title.endswith(prefix)
        )
        return 2 * len(prefix) * (is_candidate and matches_title) + (tag == "h1")


def _markup_signature(block: Block) -> tuple[str, ...]:
    """Return the markup of a block and its parent, which an article's paragraphs tend to share."""
    element = block.holder.block
    parent = element.parent or element
    return element.tag, element.attributes, parent.tag, parent.attributes


def _path_to_root(element: Element | None) -> list[Element]:
    """Return the element followed by its ancestors."""
    path = []
    while element:
        path.append(element)
        element = element.parent
    return path
