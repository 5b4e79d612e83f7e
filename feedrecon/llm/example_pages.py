"""A small labelled dataset of pages, for users without their own training data.

The pages are synthetic: typical site boilerplate around articles of varying structure. Boilerplate
and article each use one of three markup styles: semantic elements, ``div`` elements with class
names, and bare ones. Only a block's structure is learned, so its words are numbered placeholders.
"""

from itertools import count
from random import Random

from pyspark.sql import DataFrame, SparkSession

from feedrecon.sources.tables import create_local_df

_SEMANTIC, _NAMED, _BARE = range(3)

# Maps each section's div class name to its semantic HTML tag, if it has one.
_SECTION_TAGS = {
    "article": "article",
    "banner": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "notice": None,
    "advert": None,
    "comments": None,
    "share": None,
}


class _PageBuilder:
    def __init__(self, seed: int):
        self._random = Random(seed)
        self._article_style, self._style = divmod(seed % 9, 3)
        self._numbers = count()
        self.main_blocks: list[str] = []

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            f"w{next(self._numbers)}"
            for _ in range(self._random.randint(min_words, max_words))
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._words(min_words, max_words)}</a>'

    def _link_list(self, max_words: int) -> str:
        items = (
            f"<li>{self._link(1, max_words)}</li>"
            for _ in range(self._random.randint(2, 6))
        )
        return f"<ul>{''.join(items)}</ul>"

    def _line(self, min_words: int, max_words: int) -> str:
        """Generate boilerplate text. If markup distinguishes it, it may resemble article prose."""
        if self._style == self._article_style == _BARE:
            return f"<div>{self._words(min_words, max_words)}</div>"
        tag = self._random.choice(["div", "p"])
        length_factor = self._random.choice([1, 6])
        return f"<{tag}>{self._words(min_words, length_factor * max_words)}</{tag}>"

    def _part(self, name: str, inner: str) -> str:
        style = self._article_style if name == "article" else self._style
        if style == _SEMANTIC and _SECTION_TAGS[name]:
            return f"<{_SECTION_TAGS[name]}>{inner}</{_SECTION_TAGS[name]}>"
        return (
            f"<div>{inner}</div>"
            if style == _BARE
            else f'<div class="{name}">{inner}</div>'
        )

    def _some_parts(self, **sections: str) -> str:
        sampled = (name for name in sections if self._random.random() < 0.7)
        return "".join(self._part(name, sections[name]) for name in sampled)

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        text = self._words(min_words, max_words)
        link_text = self._words(1, 4)
        if self._random.random() < 0.8 or tag.startswith("h"):
            self.main_blocks.append(text)
            return f"<{tag}>{text}</{tag}>"
        self.main_blocks.append(f"{text} {link_text}")
        return f'<{tag}>{text} <a href="/">{link_text}</a></{tag}>'

    def _headline(self) -> str:
        """Generate the headline, which may be a self-link if markup distinguishes the article."""
        if self._article_style == _BARE or self._random.random() < 0.7:
            return self._main("h1", 1, 14)
        self.main_blocks.append(self._words(1, 14))
        return f'<h1><a href="/">{self.main_blocks[-1]}</a></h1>'

    def _passage(self) -> str:
        match self._random.randrange(12):
            case 0:
                return self._main("h2", 1, 8) + self._main("p", 15, 90)
            case 1:
                return f"<ul>{''.join(self._main('li', 1, 18) for _ in range(3))}</ul>"
            case 2:
                return self._main("blockquote", 5, 40)
            case 3:
                return self._main("div", 25, 140)
            case 4 | 5:
                return self._main("p", 1, 9)
            case 6 if self._style != _BARE:
                return f'<div class="advert">{self._line(2, 40)}</div>'
            case 7:
                return self._part("share", self._link_list(6))
        return self._main("p", 10, 150)

    def html(self) -> str:
        """Generate the full page, populating ``main_blocks`` as a side effect."""
        above = self._some_parts(
            notice=self._line(6, 30),
            banner=f"<h1>{self._link(1, 3)}</h1>{self._line(2, 9)}",
            menu=self._link_list(2),
            advert=self._line(2, 18),
        )
        passages = (self._passage() for _ in range(self._random.randint(0, 10)))
        article = self._headline() + self._main("p", 1, 120) + "".join(passages)
        comments = (
            f"<div>{self._link(1, 2)} said</div>{self._line(3, 30)}" for _ in range(3)
        )
        below = self._some_parts(
            comments="".join(comments),
            sidebar=f"<h3>{self._words(1, 3)}</h3>{self._link_list(9)}{self._line(4, 30)}",
            advert=self._line(2, 18),
            footer=f"{self._link_list(2)}<p>{self._words(3, 16)}</p>",
        )
        return (
            f"<html><body>{above}{self._part('article', article)}{below}</body></html>"
        )


def generate_example_pages(spark: SparkSession, seeds: range = range(270)) -> DataFrame:
    """Generate one page per seed, with its ``html`` and its article text in ``main_blocks``."""
    builders = map(_PageBuilder, seeds)
    rows = [(builder.html(), builder.main_blocks) for builder in builders]
    return create_local_df(spark, rows, "html string, main_blocks array<string>")
