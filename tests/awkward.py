"""Small tables of edge-case test data. All text, including the malformed lines, is synthetic."""

import json
import random
from datetime import UTC, datetime, timedelta

from articlemill.operators.keywords import DEFAULT_KEYWORDS

IDS = [
    None,
    "",
    " ",
    "0704.0010",
    "0704.001",
    " 0704.0010",
    "abc",
    "ABC",
    "é",
    "￮",
    "𝓜",
]
SKEWED_ID = "0000.00000000"

HEADINGS = [
    None,
    "",
    "Introduction.",
    "1. INTRODUCTION",
    "[Results]",
    "methods & data",
    "Background/Aims",
    "related work",
    "Limitations",
    "proof of theorem 1",
    "case\xa0study",
    "our\x1cmethod",
    "zero​results",
    "method-free",
    "aim\\case",
    "İntroduction",
    "résults",
    "ΟΔΟΣ",
    "ΟΔΟΣ.Α",
    'a"summary"',
    "{discussion}|(conclusion)",
    "x concluding\x85remarks",
    "acknowledgements",
]

FRAGMENTS = [
    "<S>",
    "</S>",
    "<S> ",
    " </S>",
    "<s>",
    "</s>",
    "<S<S>>",
    "<<S>/S>",
    "@xcite",
    " @xcite",
    "@xmath",
    "@xmath12",
    " @xmath٣",
    "@x@xcitemath7",
    "@xma@xmath1th2",
    "<|endoftext|>",
    " ",
    "  ",
    "\n",
    "\r",
    "\t",
    "\xa0",
    " ",
    "\x00",
    '"',
    "\\",
    "it's",
    " don't",
    " the",
    " model",
    " 3.14",
    " naïve",
    " слово",
    "山木",
    "▁",
    "𝓜",
    "é",
    ".",
    " ,",
]

COUNTS = [None, 0, 1, 1024, 1025, 7000, 7000, 7001, 16384, 16385, 40000]

MALFORMED_LINES = [
    "",
    " \t\r",
    "\xa0",
    "null",
    "17",
    '"text"',
    "[]",
    "[{}]",
    "{",
    "{}]",
    "{} x",
    "{}{}",
    "{},{}",
    '{"article_id": "cut',
    "{'article_id': 'a'}",
    '{"a": NaN}',
    '{"article_id": NaN}',
    '{"a": 01}',
    '{"a": 1,}',
    '{"article_text": ["a",]}',
    '{"article_id": "a\tb"}',
    '{"a": "\\q"}',
    '{}],"seal":0}',
    '{"article_id": 17}',
    '{"article_id": true}',
    '{"article_id": ["a"]}',
    '{"article_text": "a"}',
    '{"article_text": ""}',
    '{"abstract_text": ["a", 1]}',
    '{"section_names": [["a"]]}',
    '{"section_names": {}}',
    '{"sections": ["a"]}',
    '{"sections": [["a"], [2.5]]}',
    '{"sections": [[], "a"]}',
]

UNUSUAL_VALID_LINES = [
    "{}",
    ' {"article_id": "0010"} \r',
    '{"Article_ID": 5, "meta": {"a": [1, {"b": null}]}}',
    '{"sections": [[], null, [null]], "article_text": [null], "article_id": null}',
    '{"article_id": "\\u00e9\\n", "version": 1e3, "withdrawn": false, "": "x", "a.b": "7"}',
]


def tables() -> dict[str, list[dict]]:
    """Generate all tables. Where duplicates are allowed, about a third of the rows are identical."""
    rng = random.Random(7)

    def make_text():
        return "".join(rng.choices(FRAGMENTS, k=rng.randrange(12)))

    def make_nullable_list(make_item, length_bound=4):
        if rng.random() < 0.08:
            return None
        return [
            None if rng.random() < 0.08 else make_item()
            for _ in range(rng.randrange(length_bound))
        ]

    def make_article_id():
        return rng.choice(IDS) if rng.random() < 0.3 else f"{rng.randrange(150):04}.10"

    def make_article():
        return {
            "article_id": make_article_id(),
            "article_text": make_nullable_list(make_text, 6),
            "abstract_text": make_nullable_list(make_text),
            "section_names": make_nullable_list(lambda: rng.choice(HEADINGS), 5),
            "sections": make_nullable_list(lambda: make_nullable_list(make_text)),
        }

    def make_counted_article():
        token_counts = {
            name: rng.choice(COUNTS) for name in ("led_text_tokens", "px_text_tokens")
        }
        return make_article() | token_counts

    def make_split_article():
        return make_article() | {
            "split": rng.choice(["train"] * 5 + ["val", "test"] * 2 + ["a/b"])
        }

    def make_section():
        return {
            "article_id": make_article_id(),
            "split": rng.choice(["train"] * 4 + ["validation", "test"]),
            "section_id": rng.choice([*"imrlco", None, "", "I", " r", "intro"]),
            "section_text": None if rng.random() < 0.1 else make_text(),
            "section_summary": make_nullable_list(make_text),
            "led_tokens": rng.choice([None, 2, 9]),
            "px_tokens": rng.choice([None, 1, 9]),
        }

    skewed_article = {
        "article_id": SKEWED_ID,
        "article_text": ["the same body ."],
        "abstract_text": ["<S> the same @xcite . </S>"],
        "section_names": ["results"],
        "sections": [["the same body ."]],
    }
    skewed_section = make_section() | {
        "article_id": SKEWED_ID,
        "split": "train",
        "section_id": "m",
    }
    null_id_section = make_section() | {
        "article_id": None,
        "split": "spare",
        "section_id": "l",
    }

    def make_skewed_rows(make_row, num_rows, duplicate_row):
        rows = [make_row() for _ in range(num_rows)] + [duplicate_row] * (num_rows // 2)
        rows += rows[:5]
        rng.shuffle(rows)
        return rows

    def make_json_line():
        return json.dumps(make_article(), ensure_ascii=rng.random() < 0.5)

    def make_raw_line(line_id, line):
        delivered_at = datetime(2024, 3, 1, 2, tzinfo=UTC) + timedelta(
            days=rng.randrange(6)
        )
        delay_hours = rng.choice([None, 1, 3, 25, 49, 240])
        return {
            "line_id": line_id,
            "file_name": rng.choice(["orig_train"] * 4 + ["orig_val", "orig_test"]),
            "delivered_at": delivered_at,
            "exported_at": (
                None
                if delay_hours is None
                else delivered_at - timedelta(hours=delay_hours)
            ),
            "line": line,
        }

    lines = (
        make_skewed_rows(make_json_line, 120, json.dumps(skewed_article))
        + MALFORMED_LINES
        + UNUSUAL_VALID_LINES
    )
    return {
        "article_lines": [
            make_raw_line(*numbered_line) for numbered_line in enumerate(lines, start=1)
        ],
        "articles": make_skewed_rows(make_article, 200, skewed_article),
        "counted_articles": make_skewed_rows(
            make_counted_article,
            200,
            skewed_article | {"led_text_tokens": 7000, "px_text_tokens": 7000},
        ),
        "split_articles": make_skewed_rows(
            make_split_article, 80, skewed_article | {"split": "val"}
        ),
        "article_sections": make_skewed_rows(make_section, 400, skewed_section)
        + [null_id_section],
        "section_keywords": [
            keyword._asdict() for keyword in DEFAULT_KEYWORDS.keywords
        ],
        "documents": [
            {
                "text": rng.choice([None, make_text(), make_text()]),
                "lang": rng.choice([None, "en", "EN"]),
            }
            for _ in range(60)
        ]
        + [{"text": "seul", "lang": "fr"}],
    }
