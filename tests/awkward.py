"""Small synthetic feeds covering edge cases, including deliberately malformed records.

Each feed is skewed, with one hot key holding a third of the rows. Timestamps cluster around window
boundaries and the idle timeout, with frequent ties. Text includes empty values, control characters
and characters that sort differently in UTF-16 and code point order. Rows are stored in random
order, and messages are duplicated to simulate redelivery.
"""

import random

from tests.support import at, event, log_line, view

_ANCHORS = [0, 10, 60, 600, 2_400, 2_405, 4_210, 6_010, 7_200, 10_800, 12_600]
_OFFSETS = [0, 0, 0, 1e-6, 0.000_5, 1, 4.999_999, 5, -1e-6, 20, 29.5]
_EDGE_CASE_TEXTS = [
    "",
    "A",
    "a",
    "\xe9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "x\ty",
    "-",
    "null",
]


class _EdgeCaseGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self.pick = self._random.choice

    def second(self) -> float:
        return self.pick(_ANCHORS) + self.pick(_OFFSETS)

    def skewed(self, hot_key: str, other_keys: list[str]) -> str:
        return hot_key if self._random.random() < 1 / 3 else self.pick(other_keys)

    def sometimes(self, valid: str, malformed: list[str | None]) -> str | None:
        return self.pick(malformed) if self._random.random() < 0.15 else valid

    def text(self, _second: float) -> str | None:
        other_words = [*_EDGE_CASE_TEXTS, "new\nline", "cr\r", "\ufeffmark", "back\\n"]
        words = [self.skewed("the", other_words) for _ in range(self.pick([1, 2, 5]))]
        return self.sometimes(" ".join(words), [None, "", " ", "   "])

    def access(self, second: float) -> str | None:
        line = log_line(
            self.skewed(
                "192.0.2.1", ["", "999.0.0.4", *(f"10.0.0.{n}" for n in range(40))]
            ),
            self.skewed(
                "/", ["/a", "/b", "/c?x=1", "InvalidLogFound", *_EDGE_CASE_TEXTS]
            ),
            logged=int(second)
            + self.pick([0, 0, -1, 120, -120, 121, -121, -4_000, 10**9]),
            uid=self.pick(
                ["-"] * 150 + ["10.0.0.1", "\uff5e", "\U0001f600", *"abcdefghijkl"]
            ),
            status=self.pick([200, 200, 399, 400, 499, 500, 599, 600]),
            size=self.pick([0, 7, 7, 1_500, 2**53 + 1, "-", "-5", "9" * 19]),
            referer=self.pick(
                ["-", "HTTP://Shop.\xc9x:80/a", "https://b?x", "http://", "ftp://c"]
            ),
            agent=self.pick(["browser"] * 20 + ["SomeBOT/1", 'quoted \\" agent']),
        )
        malformed = [
            None,
            "",
            line[:40],
            line + "\n",
            line + line,
            line.replace("browser", "\u2028"),
            line.replace(" HTTP/1.1", ""),
            line.replace("HTTP/1.1", "HTTP/1.1  "),
            line.replace("+0000", "-0330"),
            line.replace("01/Jan", "31/Feb"),
        ]
        return self.sometimes(line, malformed)

    def page_view(self, _second: float) -> str | None:
        devices = [*_EDGE_CASE_TEXTS, *(f"d{n}" for n in range(40))]
        value = view(
            self.skewed("unknown", devices), self.skewed("/", _EDGE_CASE_TEXTS)
        )
        return self.sometimes(
            value, [None, "", "\t\t\t\t", "a\tb", value + "\n", value + "\tmore"]
        )

    def activity(self, _second: float) -> str | None:
        value = event(
            self.pick(
                ["page_view"] * 8 + ["add_to_cart"] * 4 + ["sale"] * 2 + ["SALE", ""]
            ),
            self.skewed("guest", [*_EDGE_CASE_TEXTS, *(f"v{n}" for n in range(15))]),
            self.skewed("sku", _EDGE_CASE_TEXTS),
            self.skewed("/", _EDGE_CASE_TEXTS),
            self.pick(["", "", "mail", "search", "news"]),
        )
        malformed = [
            None,
            "",
            ",,,,,",
            value[:-1],
            value[:-1] + "\r\n",
            value[:-1] + ",,",
            value * 2,
        ]
        return self.sometimes(value, malformed)

    def lines(self, make_value, count: int) -> list[tuple]:
        seconds = [self.second() for _ in range(count)]
        seq_numbers = self._random.sample(range(-count, 2**40), count)
        return [
            (seq, at(second), make_value(second))
            for seq, second in zip(seq_numbers, seconds)
        ]

    def messages(self, make_value, count: int) -> list[tuple]:
        rows, offsets = [], {0: 4_000, 7: 2**33}
        for _, ts, value in self.lines(make_value, count):
            partition = self.pick([0, 0, 7])
            offsets[partition] += self.pick([1] * 20 + [2, 3, 5_000])
            rows += [(partition, offsets[partition], ts, None, value)] * self.pick(
                [1] * 8 + [2, 9]
            )
        return self._random.sample(rows, len(rows))

    def records(self, count: int) -> list[tuple]:
        times = [
            None,
            *map(at, [309.007_9, 43_200, 86_399.999_999, 3_600.05, -(10**10) + 0.5]),
        ]
        values = [None, "a,b", 'say "hi"', "two\nlines", *_EDGE_CASE_TEXTS]
        return [
            (n, self.pick(times), *self._random.choices(values, k=5))
            for n in range(count)
        ]


def make_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    generator = _EdgeCaseGenerator(seed)
    return {
        "text_lines": [
            *generator.lines(generator.text, 300),
            (2**41, at(15_000), None),
        ],
        "access_lines": generator.lines(generator.access, 1_200),
        "page_view_messages": generator.messages(generator.page_view, 500),
        "activity_messages": generator.messages(generator.activity, 800),
        "activity_records": generator.records(60),
    }
