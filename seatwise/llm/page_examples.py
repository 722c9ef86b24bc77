"""Weakly supervised training examples for the block labeller, built from an unlabelled corpus.

Many pages identify their main content in the markup, which provides the labels. Their paragraphs are also reused in
synthetic layouts with sidebars, notices and comments. Some or all of the label-revealing tag and class names are then
dropped from a fraction of the examples, so the model also learns from links, lengths, words and neighbouring blocks.
"""

import html
from collections.abc import Sequence
from random import Random
from typing import NamedTuple

from seatwise.llm.html_blocks import Block, extract_text_blocks

# Tags and class, id or role tokens that mark a page region as content or boilerplate.
_CONTENT_TAGS = ("article", "main")
_CONTENT_CLASSES = ("article", "content", "entry", "main", "post", "story")
_BOILERPLATE_TAGS = ("aside", "dialog", "footer", "form", "header", "nav")
_BOILERPLATE_CLASSES = tuple(
    "ad ads advert advertisement alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies copyright foot footer header hidden login masthead menu modal nav navbar navigation "
    "newsletter notice pagination popup promo related replies reply search share side sidebar social sponsor sponsored "
    "subscribe widget".split()
)
_CONTENT_NAMES = frozenset(_CONTENT_TAGS + _CONTENT_CLASSES)
_BOILERPLATE_NAMES = frozenset(_BOILERPLATE_TAGS + _BOILERPLATE_CLASSES)

# Common boilerplate notices.
_NOTICES = (
    "We use cookies to improve your experience.",
    "© All rights reserved.",
    "Subscribe to our newsletter",
    "Advertisement",
    "Log in to leave a comment",
    "Share this page",
)

# Maps each set of names to the probability of dropping it from an example.
_NAME_DROPOUT_PROBABILITIES = {
    frozenset(): 0.5,
    _CONTENT_NAMES: 0.1,
    _BOILERPLATE_NAMES - set(_BOILERPLATE_TAGS): 0.15,
    _CONTENT_NAMES | _BOILERPLATE_NAMES: 0.25,
}
# Some pages are wrapped entirely in a form, or in a container named after their sidebar.
_WRAPPERS = ("form", "sidebar")
_WRAPPED_SHARE = 0.05


class Example(NamedTuple):
    """A page's text blocks and their content labels."""

    blocks: list[Block]
    is_content: list[bool]


def build_training_examples(
    pages: Sequence[str], n_layouts: int, rng: Random
) -> list[Example]:
    """Build examples from pages with content markup, plus `n_layouts` synthetic pages that reuse their paragraphs."""
    examples = [
        example for example in map(_label_from_markup, pages) if any(example.is_content)
    ]
    paragraphs = [
        block.text
        for example in examples
        for block, is_content in zip(*example)
        if is_content
    ]
    generator = _SyntheticPageGenerator(paragraphs, rng)
    dropout_sets = rng.choices(
        list(_NAME_DROPOUT_PROBABILITIES),
        _NAME_DROPOUT_PROBABILITIES.values(),
        k=len(examples) + n_layouts,
    )
    examples += [
        _label_from_markup(generator.page(not names & _BOILERPLATE_NAMES))
        for names in dropout_sets[len(examples) :]
    ]
    wrappers = [
        {rng.choice(_WRAPPERS)} if rng.random() < _WRAPPED_SHARE else set()
        for _ in examples
    ]
    return list(map(_replace_path_names, examples, dropout_sets, wrappers))


def _label_from_markup(page: str) -> Example:
    blocks = extract_text_blocks(page)
    return Example(
        blocks,
        [
            bool(block.path & _CONTENT_NAMES) and not block.path & _BOILERPLATE_NAMES
            for block in blocks
        ],
    )


def _replace_path_names(
    example: Example, to_drop: frozenset[str], to_add: set[str]
) -> Example:
    return example._replace(
        blocks=[
            block._replace(path=block.path - to_drop | to_add)
            for block in example.blocks
        ]
    )


class _SyntheticPageGenerator:
    """Generates HTML pages with random layouts whose markup correctly identifies content and boilerplate."""

    def __init__(self, paragraphs: Sequence[str], rng: Random):
        self._random = rng
        filler = [
            " ".join(self._word() for _ in range(rng.randint(1, 60))) + "."
            for _ in range(100)
        ]
        self._paragraphs = [*paragraphs, *filler]

    def page(self, with_hard_negatives: bool) -> str:
        """Generate a page. Hard negatives are boilerplate in or near the article, distinguishable only by markup."""
        choice = self._random.choice
        rand = self._random.random

        def sample_hard_negative(probability: float) -> str:
            if not with_hard_negatives or rand() >= probability:
                return ""
            paragraphs = "".join(
                self._article_part("p") for _ in range(choice((1, 1, 3)))
            )
            single_paragraph = self._element(
                choice(("p", "div")), self._paragraph(), choice(_BOILERPLATE_CLASSES)
            )
            return choice(
                (self._region(), self._boilerplate(paragraphs), single_paragraph)
            )

        title = self._element("h1", self._phrase()) * (rand() < 0.8)
        tag = choice(("div", "section", *"pppppp"))
        body = "".join(
            self._article_part(tag) + sample_hard_negative(0.25)
            for _ in range(choice((1, 2, 3, 5, 8, 12)))
        )
        article = self._content(
            title + (self._content(body) if rand() < 0.2 else body)
        ) + sample_hard_negative(0.3)
        if with_hard_negatives and rand() < 0.06:
            article = self._region()
        if rand() < 0.4:
            article = self._content(self._regions(1) + article + self._regions(2))
        if rand() < 0.9:
            article = (
                self._regions(3)
                + sample_hard_negative(0.2)
                + self._wrapped(article)
                + self._regions(3)
            )
        return self._wrapped(
            article if rand() < 0.9 else f"<table><tr><td>{article}</table>"
        )

    def _article_part(self, tag: str) -> str:
        choice = self._random.choice
        random_value = self._random.random()
        if random_value < 0.6:
            return self._element(tag, self._paragraph())
        if random_value < 0.7:
            return self._element(
                tag, f"{self._phrase()} {self._link()} {self._paragraph()}"
            )
        if random_value < 0.82:
            return self._element(
                choice(("h2", "h3", "h4", "p", "p", "figcaption")), self._phrase()
            )
        if random_value < 0.87:
            return self._element(choice(("blockquote", "pre")), self._paragraph())
        if random_value < 0.92:
            section = self._element("h2", self._phrase()) + self._article_part(tag)
            return self._element(choice(("div", "section")), section)
        return self._list(
            [
                choice((self._phrase, self._paragraph))()
                for _ in range(self._random.randint(2, 4))
            ]
        )

    def _regions(self, max_regions: int) -> str:
        return "".join(
            self._region() for _ in range(self._random.randint(0, max_regions))
        )

    def _region(self) -> str:
        choice = self._random.choice
        random_value = self._random.random()
        links = [self._link() for _ in range(self._random.randint(1, 5))]
        heading = self._element(
            choice(("h1", "h2", "h2", "h3", "h3", "h4")), self._phrase(3)
        ) * choice((0, 1))
        if random_value < 0.3:
            inner_html = heading + choice((self._list(links), " | ".join(links)))
        elif random_value < 0.5:
            notice = " ".join(
                [
                    choice(_NOTICES),
                    self._phrase(12) * choice((0, 1)),
                    links[0] * choice((0, 1)),
                ]
            )
            inner_html = self._element(choice(("div", "p", "span")), notice)
        elif random_value < 0.75:
            inner_html = heading + self._element(
                choice(("p", "span")), self._phrase(choice((4, 12, 300)))
            )
        else:
            inner_html = choice(
                (heading, self._element(choice(("h2", "h3")), "Comments"))
            ) + self._comments(len(links))
        return self._boilerplate(self._wrapped(inner_html))

    def _comments(self, count: int) -> str:
        choice = self._random.choice
        tag = choice(("article", "div", "div", "li"))
        classes = choice(("", self._word(), choice(_CONTENT_CLASSES)))
        make_author = choice((self._link, lambda: self._phrase(3), str))
        reply = self._link() * choice((0, 1))
        posts = (
            make_author() + self._element("p", self._phrase(80)) + reply
            for _ in range(count)
        )
        return "".join(self._element(tag, post, classes) for post in posts)

    def _list(self, items: list[str]) -> str:
        *container_tags, item_tag = self._random.choice(
            (("ul", "li"), ("ol", "li"), ("dl", "dd"), ("tr", "table", "td"))
        )
        markup = "".join(self._element(item_tag, item) for item in items)
        for tag in container_tags:
            markup = self._element(tag, markup)
        return markup

    def _content(self, inner_html: str) -> str:
        return self._named(_CONTENT_TAGS, _CONTENT_CLASSES, inner_html)

    def _boilerplate(self, inner_html: str) -> str:
        return self._named(_BOILERPLATE_TAGS, _BOILERPLATE_CLASSES, inner_html)

    def _named(
        self, tags: Sequence[str], classes: Sequence[str], inner_html: str
    ) -> str:
        if self._random.random() < 0.3:
            return self._element(self._random.choice(tags), inner_html)
        class_name = self._random.choice(classes) + self._random.choice(
            ("", f"-{self._word()}")
        )
        return self._element(
            self._random.choice(("div", "div", "section")), inner_html, class_name
        )

    def _wrapped(self, markup: str) -> str:
        while self._random.random() < 0.35:
            markup = self._element("div", markup, f"{self._word()} {self._word()}")
        return markup

    @staticmethod
    def _element(tag: str, inner_html: str, classes: str = "") -> str:
        return f'<{tag} class="{classes}">{inner_html}</{tag}>'

    def _link(self) -> str:
        return self._element("a", self._phrase(self._random.choice((2, 3, 8))))

    def _paragraph(self) -> str:
        return html.escape(self._random.choice(self._paragraphs))

    def _phrase(self, max_words: int = 8) -> str:
        return " ".join(self._paragraph().split()[: self._random.randint(1, max_words)])

    def _word(self) -> str:
        """Generate a random word with no vowels, so it never collides with a content or boilerplate name."""
        return "".join(
            self._random.choices("bcdfghjklmnpqrstvwxz", k=self._random.randint(2, 8))
        )
