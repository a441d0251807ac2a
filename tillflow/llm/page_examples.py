"""Generate training examples for the block labeller without manual annotation.

Pages whose markup identifies the article are labelled from that markup. To generalize to other pages, corpus text
is rendered in random layouts whose sections have semantic tags, only descriptive class names, or neither.
"""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Sequence
from html import escape

from tillflow.llm.html_blocks import Block, Element, split_blocks

TrainingExample = tuple[list[Block], list[bool]]

# Maps each boilerplate type to its semantic tag, common class names and typical phrases.
_BOILERPLATE_PARTS = {
    "menu": (
        "nav",
        "nav navbar navigation menu breadcrumb breadcrumbs pagination pager",
        "Home|About|Contact|Next",
    ),
    "header": (
        "header",
        "header masthead topbar banner branding logo",
        "Skip to content|Sign in|Welcome to",
    ),
    "footer": (
        "footer",
        "footer foot colophon copyright legal contentinfo",
        "© Copyright|All rights reserved.|Privacy policy|Terms of use|Powered by",
    ),
    "sidebar": (
        "aside",
        "sidebar side aside widget related popular recommended trending rail teaser complementary",
        "Related articles|Most popular|Read more|You may also like",
    ),
    "notice": (
        "dialog",
        "cookie cookies consent notice gdpr alert popup modal overlay paywall disclaimer hidden",
        "We use cookies to improve your experience.|By continuing you agree to our privacy policy.|Accept",
    ),
    "advert": (
        "aside",
        "ad ads advert adverts advertisement sponsor sponsored promo",
        "Advertisement|Sponsored",
    ),
    "form": (
        "form",
        "form newsletter subscribe signup login search",
        "Subscribe to our newsletter|Email|Search",
    ),
    "share": (
        "aside",
        "share sharing social tags toolbar",
        "Share this|Follow us|Print|Tags",
    ),
    "comments": (
        "section",
        "comments comment replies reply discussion responses thread feedback",
        "Comments|Reply|Leave a comment|wrote:|says:|days ago",
    ),
}
_ARTICLE_CLASS_NAMES = "article content post entry story main body text prose".split()
_GENERIC_CLASS_NAMES = "container wrapper wrap row col inner box page layout site block section grid item list left".split()

_BOILERPLATE_MARKERS = {
    tag for tag, _, _ in _BOILERPLATE_PARTS.values() if tag != "section"
} | {"button", "select", "svg"}
_BOILERPLATE_MARKERS |= {
    f".{name}" for _, names, _ in _BOILERPLATE_PARTS.values() for name in names.split()
}

# Prefix that marks article blocks while a layout is parsed. This Unicode noncharacter must not appear in input text.
_SENTINEL = "\ufdd0"


def labelled_by_markup(blocks: list[Block]) -> TrainingExample | None:
    """Label the largest ``article`` as main content, falling back to ``main``. Return None if there is neither."""
    for tag in ("article", "main"):
        containers = [
            None if _is_boilerplate(block) else _find_outermost(block.element, tag)
            for block in blocks
        ]
        text_lengths = Counter()
        for container, block in zip(containers, blocks):
            text_lengths[container] += len(block.text)
        del text_lengths[None]
        if text_lengths:
            largest = max(text_lengths, key=text_lengths.get)
            return blocks, [container is largest for container in containers]
    return None


def _is_boilerplate(block: Block) -> bool:
    markers = _BOILERPLATE_MARKERS.intersection(block.element.path)
    return bool(
        markers - {"header", ".header"} if "h1" in block.element.path else markers
    )


def _find_outermost(element: Element | None, tag: str) -> Element | None:
    outermost = None
    while element:
        outermost = element if element.tag == tag else outermost
        element = element.outer
    return outermost


class LayoutGenerator:
    """Generates synthetic pages with random layouts, using text spans sampled from ``words``."""

    def __init__(self, words: Sequence[str], seed: int):
        self._words = [escape(word) for word in words] or _GENERIC_CLASS_NAMES
        self._random = random.Random(seed)
        self._marked_up = self._named = 0.0

    def example(self) -> TrainingExample:
        self._marked_up = self._random.choice([0, 0, 0.5, 1])
        self._named = self._random.choice([0, 0.5, 1, 1])
        blocks = split_blocks(self._page())
        labels = [_SENTINEL in block.text for block in blocks]
        for block in blocks:
            block.text = block.text.replace(_SENTINEL, "") or block.text
        return blocks, labels

    def _page(self) -> str:
        if self._chance(0.03):
            return self._some(signed=True, **dict.fromkeys(_BOILERPLATE_PARTS, 0.5))
        use_table = self._chance(0.12)
        main_column = self._some(menu=0.15, advert=0.2) + self._article(
            is_bare=self._chance(0.5 if use_table else 0.05)
        )
        main_column += self._some(
            share=0.2, advert=0.2, sidebar=0.2, comments=0.5, form=0.2
        )
        if self._chance(0.6) and not use_table:
            main_column = self._element(
                main_column, "main", _ARTICLE_CLASS_NAMES + _GENERIC_CLASS_NAMES
            )
        columns = [
            self._some(sidebar=0.25),
            main_column,
            self._some(sidebar=0.4, comments=0.1),
        ]
        if use_table:
            columns[::2] = (
                self._content(self._random.choice(["menu", "sidebar", "advert"]))
                for _ in range(2)
            )
            body = (
                "<table><tr>"
                + "".join(f"<td>{cell}</td>" for cell in columns)
                + "</tr></table>"
            )
        else:
            body = self._wrapped("".join(columns))
        header = self._some(notice=0.3, header=0.6, menu=0.7, advert=0.3, form=0.1)
        return self._wrapped(
            header + body + self._some(advert=0.15, form=0.15, footer=0.85, notice=0.2)
        )

    def _article(self, is_bare: bool) -> str:
        paragraph_template = self._random.choice(
            ["<p>{}</p>"] * 6 + ["<p>{}", "<div>{}</div>", "{}<br><br>"]
        )
        use_sections = self._chance(0.2)
        body = ""
        for _ in range(self._random.choice([1, 1, 1, 2, 3, 4])):
            section = "".join(
                self._passage(paragraph_template)
                for _ in range(self._random.randint(1, 4))
            )
            if body:
                body += self._some(
                    signed=True,
                    advert=0.25,
                    sidebar=0.1,
                    form=0.05,
                    share=0.05,
                    notice=0.05,
                )
                section = (
                    f"<h2>{_SENTINEL}{self._text(1, 8)}</h2>" * self._chance(0.5)
                    + section
                )
            body += (
                self._element(section, "section", _GENERIC_CLASS_NAMES)
                if use_sections
                else section
            )
        heading = self._random.choice(["h1"] * 5 + ["h2"])
        title = f"<{heading}>{_SENTINEL}{self._text(1, 12)}</{heading}>" * self._chance(
            0.85
        )
        if heading == "h1" and self._chance(0.15):
            title = self._element(title, "header", ["header", "title", "headline"])
        if self._chance(0.3):
            body = self._element(body, "div", _ARTICLE_CLASS_NAMES)
        footer = self._some(
            signed=True, share=0.15, footer=0.1, sidebar=0.1, comments=0.15
        )
        if is_bare:
            return title + body + footer
        return self._element(
            title + body + footer,
            self._random.choice(["article"] * 3 + ["main"]),
            _ARTICLE_CLASS_NAMES,
        )

    def _passage(self, paragraph_template: str) -> str:
        def render_items(template: str, max_words: int) -> str:
            return "".join(
                template.format(_SENTINEL + self._prose(1, max_words))
                for _ in range(self._random.randint(2, 4))
            )

        random_value = self._random.random()
        if random_value < 0.07:
            return f"<{(tag := self._random.choice(['ul', 'ol']))}>{render_items('<li>{}</li>', 20)}</{tag}>"
        if random_value < 0.10:
            return f"<table><tr>{render_items('<th>{}</th>', 3)}</tr><tr>{render_items('<td>{}</td>', 8)}</tr></table>"
        if random_value < 0.18:
            paragraph_template = self._random.choice(
                [
                    "<blockquote>{}</blockquote>",
                    "<blockquote><p>{}</p></blockquote>",
                    "<pre><code>{}</code></pre>",
                    "<figure><img><figcaption>{}</figcaption></figure>",
                    "<h3>{}</h3>",
                ]
            )
        if self._chance(0.04):
            return paragraph_template.format(
                _SENTINEL
                + self._saying(self._random.choice(list(_BOILERPLATE_PARTS)), 3, 20)
            )
        return paragraph_template.format(
            _SENTINEL
            + (self._prose(15, 120) if self._chance(0.8) else self._prose(1, 15))
        )

    def _some(self, signed: bool = False, **probabilities: float) -> str:
        """Render each boilerplate type with its given probability, in random order.

        If ``signed`` is true, each part always has a tag or class name that identifies it as boilerplate.
        """
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability)
        ]
        self._random.shuffle(kinds)
        return "".join(
            self._element(
                self._content(kind),
                _BOILERPLATE_PARTS[kind][0],
                _BOILERPLATE_PARTS[kind][1].split(),
                signed,
            )
            for kind in kinds
        )

    def _content(self, kind: str) -> str:
        def render_line(
            tags: str, min_words: int, max_words: int, probability: float = 1
        ) -> str:
            tag = self._random.choice(tags.split())
            return (
                f"<{tag}>{self._saying(kind, min_words, max_words)}</{tag}>"
                * self._chance(probability)
            )

        match kind:
            case "menu" | "share":
                return self._links(kind, 2)
            case "header":
                return (
                    render_line("h1 div a p", 1, 4)
                    + render_line("p div", 3, 16, 0.5)
                    + self._links(kind, 2) * self._chance(0.4)
                )
            case "sidebar":
                teasers = "".join(
                    render_line("p p div article li", 6, 60)
                    for _ in range(self._random.randint(1, 3))
                )
                return render_line("h2 h3 h4", 1, 4, 0.7) + (
                    self._links(kind, 10) if self._chance(0.5) else teasers
                )
            case "form":
                return (
                    render_line("p h3", 3, 25, 0.6)
                    + render_line("label", 1, 6, 0.7)
                    + "<input>"
                    + render_line("button", 1, 2)
                )
            case "comments":
                tag = self._random.choice(["article", "li", "div"])
                class_names = self._random.choice([["comment"], _GENERIC_CLASS_NAMES])
                author_tag = self._random.choice(["b", "a", "h4", "div", "span"])
                body_tag = self._random.choice(["p", "p", "div"])
                show_author = self._chance(0.8)
                comments = (
                    render_line(author_tag, 1, 4, show_author)
                    + render_line(body_tag, 4, 80)
                    for _ in range(self._random.randint(1, 4))
                )
                return render_line("h2 h3", 1, 3, 0.7) + "".join(
                    self._element(comment, tag, class_names) for comment in comments
                )
            case "footer":
                return (
                    self._links(kind, 3) * self._chance(0.4)
                    + render_line("p span small", 3, 40)
                    + render_line("p", 3, 20, 0.3)
                )
            case _:
                return render_line("p span a div", 2, 40) + render_line(
                    "button a", 1, 3, 0.4
                )

    def _links(self, kind: str, max_words: int) -> str:
        links = [
            f"<a>{self._saying(kind, 1, max_words)}</a>"
            for _ in range(self._random.randint(2, 6))
        ]
        if self._chance(0.35):
            return self._random.choice([" ", " | ", "<br>"]).join(links)
        return "<ul>" + "".join(f"<li>{link}</li>" for link in links) + "</ul>"

    def _element(
        self, content: str, tag: str, class_names: Sequence[str], signed: bool = False
    ) -> str:
        tag = (
            tag
            if self._chance(self._marked_up)
            else self._random.choice(["div"] * 8 + ["section", "center"])
        )
        use_class_name = self._chance(self._named) or (
            signed and tag not in _BOILERPLATE_MARKERS
        )
        extra_class_names = (
            _GENERIC_CLASS_NAMES + _ARTICLE_CLASS_NAMES
            if use_class_name
            else _GENERIC_CLASS_NAMES
        )
        classes = [self._random.choice(class_names)] * use_class_name + [
            self._random.choice(extra_class_names)
        ] * self._chance(0.3)
        return f'<{tag} class="{"-".join(classes)}">{content}</{tag}>'

    def _wrapped(self, content: str) -> str:
        return (
            self._element(content, "div", [*_GENERIC_CLASS_NAMES, "main", "content"])
            if self._chance(0.4)
            else content
        )

    def _saying(self, kind: str, min_words: int, max_words: int) -> str:
        if self._chance(0.3):
            return f"{self._random.choice(_BOILERPLATE_PARTS[kind][2].split('|'))} {self._text(min_words, max_words) * (min_words > 1)}"
        return (
            self._prose(min_words, max_words)
            if max_words > 12
            else self._text(min_words, max_words)
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        text = self._text(min_words, max_words)
        if self._chance(0.3):
            tag = self._random.choice(
                ["a", "a", "b", "i", "em", "strong", "span", "code"]
            )
            text += f" <{tag}>{self._text(1, 4 if tag == 'a' else max_words)}</{tag}>"
        return text + "." * self._chance(0.7)

    def _text(self, min_words: int, max_words: int) -> str:
        start = self._random.randrange(len(self._words))
        return " ".join(
            self._words[
                start : start
                + round(min_words * (max_words / min_words) ** self._random.random())
            ]
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
