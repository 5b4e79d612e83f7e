"""Parse a web page into a flat list of text blocks and compute shallow features for each block.

Word counts and link densities of a block and its neighbours distinguish content from boilerplate
(Kohlschuetter et al., "Boilerplate Detection using Shallow Text Features", 2010). They cannot
distinguish user comments or long notices from the article, so markup features are included too.
"""

import re
from collections import Counter
from html import unescape
from itertools import count
from typing import NamedTuple

import numpy as np

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "furniture_density",
    "in_article",
    "heading_weight",
    "is_prose",
)


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Matches a comment, tag or declaration, even if it is truncated at the end of the page.
_MARKUP = re.compile(
    r"""<!(?=--).*?(?:--!?>|\Z)
      | <(?P<closing>/?)(?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_SELF_CLOSED = re.compile(r"""(?<![^\s"'])/\Z""")

# HTML tags grouped by role. Any non-inline element ends the current block.
_INLINE_TAGS = _parse_name_set(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark nobr q ruby"
    " s samp small span strike strong sub sup time tt u var wbr"
)
_VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _parse_name_set(
    "iframe noembed noframes noscript script style textarea title"
)
_HIDDEN_TAGS = _parse_name_set(
    "audio button canvas datalist object select svg template video"
)
_BOILERPLATE_TAGS = _parse_name_set("aside dialog footer header menu nav")
_HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
_PROSE_TAGS = _parse_name_set("blockquote p pre")
_CLOSED_BY_SIBLING = {
    "a": ("a",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "li": ("li",),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Words that sites commonly use in class names, ids and roles.
_BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment"
    " comments complementary consent contentinfo cookie cookies copyright dialog foot footer header"
    " login masthead menu modal nav navbar navigation newsletter notice pager pagination popup"
    " promo related replies reply search share side sidebar signup social sponsor sponsored"
    " subscribe toolbar topbar widget"
)
_CONTENT_WORDS = _parse_name_set("article content entry main post story")
_LAYOUT_WORDS = _parse_name_set("category has layout no tag with without")
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_COMMENTS_HEADING = re.compile(
    r"(\d+ )?(reader |user )?comments?( \(\d+\))?:?|leave a (comment|reply)",
    re.IGNORECASE,
)

# A section id with at least this many words is a heading slug rather than a structural hint.
_ANCHOR_WORDS = 3

# Content scopes, ordered by how strongly the markup indicates main content.
_UNMARKED, _NAMED, _MAIN, _ARTICLE = range(4)


class _ElementContext(NamedTuple):
    """Parser state for an open element, including properties inherited from its ancestors.

    Element IDs start at 1. ``furniture`` is the ID of the innermost element marked as boilerplate,
    and ``article`` is the ID of the outermost ``article``. Each is 0 if there is no such element.
    """

    tag: str = ""
    element: str = ""
    scope: int = _UNMARKED
    unseen: bool = False
    link: bool = False
    furniture: int = 0
    article: int = 0
    form: bool = False


class Block(NamedTuple):
    """Text between two block boundaries. Densities are fractions of its character count."""

    text: str
    words: int
    link_density: float
    furniture_density: float
    context: _ElementContext


def _decode_entities(raw_text: str) -> str:
    """Decode HTML entities, first truncating long numeric references that Python would reject."""
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", raw_text))


def _extract_hint_words(tag: str, attributes: dict[str, str]) -> set[str]:
    """Tokenize an element's class, id, role and itemprop attributes.

    Skips layout modifiers such as ``has-sidebar`` and heading anchors such as ``using-the-menu``.
    """
    hints = set()
    for attribute in ("class", "id", "role", "itemprop"):
        for name in attributes.get(attribute, "").split():
            words = {word.lower() for word in _WORD.findall(name)}
            is_anchor = attribute == "id" and (tag == "section" or tag in _HEADING_TAGS)
            if not (
                words & _LAYOUT_WORDS or (is_anchor and len(words) >= _ANCHOR_WORDS)
            ):
                hints |= words
    return hints


def _build_child_context(
    parent: _ElementContext, tag: str, attributes: dict[str, str], element_id: int
) -> _ElementContext:
    hints = (
        _extract_hint_words(tag, attributes)
        if attributes and tag not in ("html", "body")
        else set()
    )
    if tag in _BOILERPLATE_TAGS:
        hints.add(tag)
    boilerplate_hints = (
        hints & (_BOILERPLATE_TAGS | _BOILERPLATE_WORDS) if hints else hints
    )
    is_article_header = boilerplate_hints == {"header"} and parent.scope >= _MAIN
    is_main = tag == "main" or attributes.get("role") == "main"
    scope = _UNMARKED
    if tag == "article":
        scope = _ARTICLE
    elif is_main:
        scope = _MAIN
    elif hints & _CONTENT_WORDS and not boilerplate_hints and tag not in _INLINE_TAGS:
        scope = _NAMED
    boilerplate_id = (
        element_id if boilerplate_hints and not is_article_header else parent.furniture
    )
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
    return _ElementContext(
        tag=tag,
        element=parent.element if tag in _INLINE_TAGS else tag,
        scope=max(parent.scope, scope),
        unseen=parent.unseen or is_hidden or tag in _HIDDEN_TAGS,
        link=parent.link or (tag == "a" and "href" in attributes),
        furniture=0 if is_main else boilerplate_id,
        article=parent.article or (element_id if tag == "article" else 0),
        # Some sites wrap the whole page in one form.
        form=tag == "form" or (parent.form and not scope),
    )


class _BlockReader:
    """Collects blocks in one pass. Unclosed elements end with their parent or next sibling."""

    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.furniture_around: dict[int, int] = {}
        self._numbers = count(1)
        self._open = [_ElementContext()]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, _ElementContext]] = []

    def start_element(self, tag: str, raw_attributes: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open_tags["svg"]
        ):
            self.end_block()
            self._close("p")
        while self._open[-1].tag in _CLOSED_BY_SIBLING.get(tag, ()):
            self._close(self._open[-1].tag)
        if tag == "br":
            self.add_text(" ")
        if tag not in _VOID_TAGS and not (
            tag in _HIDDEN_TAGS and raw_attributes.endswith("/")
        ):
            pairs = _ATTRIBUTE.findall(raw_attributes)
            attributes = {name.lower(): value.strip("\"'") for name, value in pairs}
            parent = self._open[-1]
            self._open.append(
                _build_child_context(parent, tag, attributes, next(self._numbers))
            )
            self._open_tags[tag] += 1
            self.furniture_around.setdefault(self._open[-1].furniture, parent.furniture)

    def end_element(self, tag: str) -> None:
        if (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._open_tags["svg"]
        ):
            self.end_block()
        self._close(tag)

    def add_text(self, raw_text: str) -> None:
        if raw_text and not self._open[-1].unseen:
            self._runs.append((_decode_entities(raw_text), self._open[-1]))

    def _close(self, tag: str) -> None:
        remaining = self._open_tags[tag] - 1
        while 0 <= remaining < self._open_tags[tag]:
            self._open_tags[self._open.pop().tag] -= 1

    def end_block(self) -> None:
        """Flush the text buffered since the last boundary into a block, unless it is blank."""
        runs, self._runs = self._runs, []
        words = "".join(data for data, _ in runs).split()
        if not words:
            return
        run_lengths = [(len(data.strip()), context) for data, context in runs]
        n_chars, (_, context) = sum(n for n, _ in run_lengths), max(run_lengths)
        text = " ".join(words)
        boilerplate_chars = sum(
            n for n, ctx in run_lengths if ctx.furniture or ctx.form
        )
        if self._open[-1].tag in _HEADING_TAGS - {"h1"} and _COMMENTS_HEADING.fullmatch(
            text
        ):
            boilerplate_chars, self._open[-2] = n_chars, self._open[-2]._replace(
                furniture=next(self._numbers)
            )
            context = context._replace(furniture=self._open[-2].furniture)
        link_chars = sum(n for n, ctx in run_lengths if ctx.link)
        self.blocks.append(
            Block(
                text,
                len(words),
                link_chars / n_chars,
                boilerplate_chars / n_chars,
                context,
            )
        )


def _filter_plain_blocks(blocks: list[Block]) -> list[Block]:
    return [
        block
        for block in blocks
        if max(block.link_density, block.furniture_density) < 0.5
    ]


def _count_body_words(blocks: list[Block]) -> int:
    return sum(
        block.words
        for block in _filter_plain_blocks(blocks)
        if block.context.element not in _HEADING_TAGS
    )


def _ignore_wrapper_hints(
    blocks: list[Block], boilerplate_parents: dict[int, int]
) -> list[Block]:
    """Ignore boilerplate hints such as ``content-sidebar-wrap`` on the headline's ancestors.

    The hints are kept unless ignoring them more than doubles the page's body word count.
    """
    contexts = (block.context for block in blocks)
    headlines = [ctx for ctx in contexts if ctx.element == "h1" and ctx.scope]
    if not headlines or not all(ctx.furniture for ctx in headlines):
        return blocks
    wrapper_ids = set()
    element_id = max(headlines, key=lambda ctx: ctx.scope).furniture
    while element_id and element_id not in wrapper_ids:
        wrapper_ids.add(element_id)
        element_id = boilerplate_parents.get(element_id)
    adjusted = [
        (
            block._replace(furniture_density=0.0)
            if block.context.furniture in wrapper_ids and not block.context.form
            else block
        )
        for block in blocks
    ]
    return (
        adjusted
        if _count_body_words(adjusted) > 2 * _count_body_words(blocks)
        else blocks
    )


def extract_text_blocks(html: str) -> list[Block]:
    """Return visible text blocks in page order, with entities decoded and whitespace collapsed."""
    reader, position = _BlockReader(), 0
    while markup := _MARKUP.search(html, position):
        reader.add_text(html[position : markup.start()])
        tag = (markup["tag"] or "").lower()
        position = markup.end()
        if tag in _RAW_TEXT_TAGS and not markup["closing"]:
            if not _SELF_CLOSED.search(markup["attributes"]):
                end_tag_pattern = re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE)
                position = end_tag_pattern.search(html, position).end()
        elif markup["closing"]:
            reader.end_element(tag)
        elif tag:
            reader.start_element(tag, markup["attributes"])
    reader.add_text(html[position:])
    reader.end_block()
    return _ignore_wrapper_hints(reader.blocks, reader.furniture_around)


def _find_article_scope(blocks: list[Block]) -> int:
    """Return the strongest scope containing a headline or over 20% of the words in plain blocks."""
    plain_blocks = _filter_plain_blocks(blocks)
    total_words = sum(block.words for block in plain_blocks)
    for scope in (_ARTICLE, _MAIN, _NAMED):
        scope_blocks = [block for block in plain_blocks if block.context.scope >= scope]
        has_headline = any(block.context.element == "h1" for block in scope_blocks)
        if has_headline or 5 * sum(block.words for block in scope_blocks) > total_words:
            return scope
    return _UNMARKED


def _find_teasers(blocks: list[Block]) -> set[int]:
    """Return the IDs of ``article`` elements that have a linked heading and no ``h1``.

    The result is empty unless another ``article`` on the page has an ``h1``.
    """
    headings = [
        b for b in blocks if b.context.article and b.context.element in _HEADING_TAGS
    ]
    ids_with_h1 = {
        block.context.article for block in headings if block.context.element == "h1"
    }
    ids_with_link = {
        block.context.article for block in headings if block.link_density > 0.5
    }
    return ids_with_link - ids_with_h1 if ids_with_h1 else set()


def compute_block_features(blocks: list[Block]) -> np.ndarray:
    """Return a feature matrix with one row of :data:`FEATURES` per block.

    ``in_article`` is 1 inside the marked article, -1 outside it, and 0 if no article is marked.
    ``heading_weight`` is 2 for ``h1``, 1 for other headings, and 0 otherwise.
    """
    scope = _find_article_scope(blocks)
    teaser_ids = _find_teasers(blocks)

    def encode_in_article(ctx: _ElementContext) -> int:
        return (
            -1
            if ctx.scope < scope or ctx.article in teaser_ids
            else int(scope != _UNMARKED)
        )

    text_features = np.array(
        [(0, 0), *((block.words, block.link_density) for block in blocks), (0, 0)]
    )
    markup_features = [
        (
            block.furniture_density,
            encode_in_article(block.context),
            (block.context.element in _HEADING_TAGS) + (block.context.element == "h1"),
            block.context.element in _PROSE_TAGS,
        )
        for block in blocks
    ]
    return np.hstack(
        [
            text_features[1:-1],
            text_features[:-2],
            text_features[2:],
            np.reshape(markup_features, (-1, 4)),
        ]
    )
