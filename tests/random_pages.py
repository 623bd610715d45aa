"""Generate synthetic HTML pages for fuzz testing, with randomised casing, quoting, whitespace and nesting."""

from __future__ import annotations

import random

_TEXTS = [
    "$1,200",
    "SOLD",
    "-",
    " ",
    "\n\t",
    "a &lt;b&gt;",
    "R&amp;D",
    "&nbsp;",
    "é车",
    "1 < 2",
    "3 > 2",
    "it's",
    '5"',
]
_LABELS = [
    "Price",
    "price.",
    "Power",
    "Availability",
    "Company",
    "Address",
    "Note (1)",
    " Spaced ",
    "",
]
_DETAIL_TABLE_ATTRS = {"cellspacing": "0", "cellpadding": "5", "width": "100%"}
_DATES = "Posted on: 5-Feb-2019 &#160;|&#xA0; Last Updated on: 12-Feb-2019"


class RandomPageGenerator:
    def __init__(self, seed: int) -> None:
        self.chance = random.Random(seed)

    def advert(self) -> str:
        parts = [
            self._content(3),
            self._table(3, "label"),
            self._content(2),
            self._table(2, "sellerlabel"),
        ]
        return "".join(part for part in parts if self.chance.random() < 0.9)

    def index(self, depth: int = 4) -> str:
        parts = []
        for _ in range(self.chance.randint(1, 3)):
            href = self.chance.choice(
                ["loan.php", f"info.php?ID={self.chance.randrange(50)}&amp;DL=1001"]
            )
            parts.append(
                self._element(
                    "a", "car", {self.chance.choice(["href"] * 5 + ["name"]): href}
                )
            )
            if depth:
                parts.append(
                    self._element(
                        self.chance.choice(["strong", "strong", "span"]),
                        self.index(depth - 1),
                    )
                )
        return "".join(self.chance.sample(parts, len(parts)))

    def _element(
        self, tag: str, inner_html: str | None, attributes: dict[str, str] | None = None
    ) -> str:
        choice = self.chance.choice
        noise_attrs = {
            "title": "a > b",
            "data-id": "cartags",
            "alt": "class=label",
            "xclass": "label",
        }
        selected_attrs = [
            *(attributes or {}).items(),
            *self.chance.sample(sorted(noise_attrs.items()), choice([0, 0, 1, 2])),
        ]
        attrs_html = ""
        for name, value in self.chance.sample(selected_attrs, len(selected_attrs)):
            quote = choice(['"', "'"] if " " in value else ['"', "'", ""])
            attrs_html += (
                choice([" ", "\n  "])
                + self._spelled(name)
                + choice(["=", " = "])
                + quote
                + value
                + quote
            )
        suffix = (
            ""
            if inner_html is None
            else f"{inner_html}</{self._spelled(tag)}{choice(['', ' '])}>"
        )
        return f"<{self._spelled(tag)}{attrs_html}{choice(['', ' '])}>{suffix}"

    def _spelled(self, name: str) -> str:
        return self.chance.choice([name, name, name.upper(), name.title()])

    def _table(self, depth: int, label_class: str | None = None) -> str:
        def make_cell() -> str:
            if self.chance.random() < 0.5:
                return self._element("td", self._content(depth - 1))
            classes = self.chance.choice(["{}", "grey {}", "{} x", "{}s"]).format(
                label_class or "label"
            )
            return self._element("td", self.chance.choice(_LABELS), {"class": classes})

        rows = (
            self._element(
                "tr", "".join(make_cell() for _ in range(self.chance.randrange(4)))
            )
            for _ in range(depth + 2)
        )
        return self._element(
            "table",
            "".join(rows),
            _DETAIL_TABLE_ATTRS if label_class or self.chance.random() < 0.1 else None,
        )

    def _content(self, depth: int) -> str:
        choice = self.chance.choice
        leaf_builders = [
            lambda: choice(_TEXTS),
            lambda: choice(_TEXTS),
            lambda: "<!-- </td></table><div id=cartags> -->",
            lambda: self._element(
                "img",
                None,
                {"src": f"https://h/cars_used/{self.chance.randrange(3)}.jpg"},
            ),
            lambda: self._element("div", _DATES, {"id": "usedcar_postdate"}),
        ]
        nested_builders = [
            lambda: self._table(depth),
            lambda: self._element(
                "div",
                self._content(depth - 1),
                {"id": choice(["cartags", "gallery_holder", "x"])},
            ),
            lambda: self._element(
                "a",
                self._content(0),
                {"class": choice(["link_redbanner", "x link_redbanner", "x"])},
            ),
        ]
        return "".join(
            choice(leaf_builders + nested_builders if depth > 0 else leaf_builders)()
            for _ in range(self.chance.randint(1, 3))
        )
