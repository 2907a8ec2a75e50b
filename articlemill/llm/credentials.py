"""Find secrets in texts, and the further parts that make up a credential with them.

A credential has up to three parts: an identifier, a secret and an endpoint. Some shapes are
telling on their own. Others, such as a short password, a random-looking word, a user name or a
host, are everywhere, and are reported only where a complementary part lies close by in the same
paragraph.
"""

import math
import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from articlemill.llm.frames import add_columns, text_column
from articlemill.llm.texts import lists, structs

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class Rule(NamedTuple):
    """A shape of text. Its span is the group ``span`` if there is one, else the whole match."""

    kind: str
    role: str
    pattern: str
    #: The roles of which one must be near; none for a shape that counts on its own.
    needs: tuple[str, ...] = ()
    accepts: Callable[[re.Match], bool] = bool


def _has_long_value(match: re.Match) -> bool:
    return len(match[1]) >= 8


def _looks_random(match: re.Match) -> bool:
    word = match[0]
    entropy = -sum(
        n / len(word) * math.log2(n / len(word)) for n in Counter(word).values()
    )
    is_mixed = all(
        any(map(test, word)) for test in (str.islower, str.isupper, str.isdigit)
    )
    return is_mixed and entropy >= 3.7


_IS = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = "(?i:password|passwd|secret|token|api_?key)"
_PASSWORD_NAME = "(?i:password|passwd|passphrase|pwd|secret)"
_ACCOUNT_NAME = (
    "(?i:user(?:_?name|_?id)?|uid|login|client_?id|account(?:_?name|_?id)?|key_?id)"
)
_HOST_NAME = "(?i:host(?:name)?|server|endpoint)"
_HOST = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+(?::[0-9]{1,5})?"

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"{_SECRET_NAME}{_IS}([A-Za-z0-9+/_.=-]+)",
        (),
        _has_long_value,
    ),
    Rule("access", IDENTIFIER, "AKIA[A-Z0-9]{12,}"),
    Rule("hex", SECRET, "[0-9a-f]{32,}"),
    Rule(
        "password",
        SECRET,
        rf"""{_PASSWORD_NAME}{_IS}[^\s"',;]{{4,}}""",
        (IDENTIFIER, ENDPOINT),
    ),
    Rule(
        "password",
        SECRET,
        r"://[^\s:/@]*+:(?P<span>[^\s/@]++)@",
        (IDENTIFIER, ENDPOINT),
    ),
    Rule("random", SECRET, "[A-Za-z0-9+/_-]{20,}={0,2}", (IDENTIFIER,), _looks_random),
    Rule(
        "account",
        IDENTIFIER,
        rf"(?<![A-Za-z]){_ACCOUNT_NAME}{_IS}[\w@.-]{{2,}}",
        (SECRET,),
    ),
    Rule("account", IDENTIFIER, r"://(?P<span>[^\s:/@]++):[^\s/@]++@", (SECRET,)),
    Rule("endpoint", ENDPOINT, rf"://(?:[^\s/@]++@)?(?P<span>{_HOST})", (SECRET,)),
    Rule(
        "endpoint",
        ENDPOINT,
        rf"(?<![A-Za-z]){_HOST_NAME}{_IS}{_HOST}(?!://)",
        (SECRET,),
    ),
    Rule(
        "endpoint",
        ENDPOINT,
        r"(?<![\w.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}:[0-9]{1,5}\b",
        (SECRET,),
    ),
)

#: The kinds that are reported wherever they stand.
PLAIN_KINDS = tuple(rule.kind for rule in RULES if not rule.needs)

#: A text with anything to report has one of these, so other texts need no closer look.
_HINT = "|".join(
    [
        f"(?:{_SECRET_NAME}|{_PASSWORD_NAME}|{_ACCOUNT_NAME}){_IS}",
        "AKIA",
        "[0-9a-f]{32}",
        "://",
    ]
)

_PATTERNS = [re.compile(rule.pattern, re.ASCII) for rule in RULES]
_PARAGRAPH_BREAK = re.compile(r"\n[\x20\t\r]*\n")

_FINDING = pa.struct(
    {
        "kind": pa.string(),
        "role": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "credential": pa.int64(),
    }
)
_FINDINGS = "array<struct<kind: string, role: string, start: long, end: long, credential: long>>"


class Finding(NamedTuple):
    """A reported span, in code points. Linked parts share the number of their ``credential``."""

    kind: str
    role: str
    start: int
    end: int
    credential: int


class _Part(NamedTuple):
    """A match, and the stretch of its paragraph in which a partner counts as near."""

    start: int
    order: int
    end: int
    near_from: int
    near_to: int
    rule: Rule


class _Intervals:
    """One side of an interval join: parts by start, with the furthest end so far."""

    def __init__(self, parts: list[_Part]):
        self._starts = [part.start for part in parts]
        self._furthest = list(accumulate((part.end for part in parts), max, initial=-1))

    def overlap(self, start: int, end: int) -> bool:
        return self._furthest[bisect_right(self._starts, end - 1)] > start

    def contain(self, start: int, end: int) -> bool:
        return self._furthest[bisect_right(self._starts, start)] >= end


def find_credentials(text: str, reach: int = 200) -> list[Finding]:
    """The findings of one text, by start and then in the order of ``RULES``."""
    parts = _parts(text, reach)
    reported = [part for part in parts if not part.rule.needs]
    for rule in RULES[len(PLAIN_KINDS) :]:
        reported = sorted(reported + _supported(rule, parts, reported))
    findings, credential, reached = [], -1, -1
    for part in reported:
        credential += part.start >= reached
        reached = max(reached, part.near_to)
        findings.append(
            Finding(part.rule.kind, part.rule.role, part.start, part.end, credential)
        )
    return findings


def _parts(text: str, reach: int) -> list[_Part]:
    borders = [
        0,
        *(match.end() for match in _PARAGRAPH_BREAK.finditer(text)),
        len(text),
    ]
    parts = []
    for order, (rule, pattern) in enumerate(zip(RULES, _PATTERNS)):
        for match in filter(rule.accepts, pattern.finditer(text)):
            start, end = match.span(pattern.groupindex.get("span", 0))
            scope = bisect_right(borders, start)
            near = max(start - reach - 1, borders[scope - 1]), min(
                end + reach + 1, borders[scope]
            )
            parts.append(_Part(start, order, end, *near, rule))
    return sorted(parts)


def _supported(rule: Rule, parts: list[_Part], reported: list[_Part]) -> list[_Part]:
    """The matches of a weak rule that have a partner near and are not part of a finding already.

    Secrets come first among the rules, so that only a reported secret vouches for other parts.
    """
    witnesses = parts if rule.role == SECRET else reported
    partners = _Intervals([part for part in witnesses if part.rule.role in rule.needs])
    found = [
        p for p in parts if p.rule is rule and partners.overlap(p.near_from, p.near_to)
    ]
    if rule.kind == "random":
        is_explained = _Intervals(
            [part for part in parts if part.rule is not rule]
        ).overlap
    else:
        is_explained = _Intervals(reported).contain
    return [part for part in found if not is_explained(part.start, part.end)]


def scan_secrets(docs: DataFrame, reach: int = 200) -> DataFrame:
    """Add ``secrets``, the list of each text's ``Finding``s. Nothing is shuffled.

    Parts are linked if at most ``reach`` code points and no blank line lie between them. Matches
    of one rule do not overlap; those of different rules may.

    The column takes the place of any of the same name; other columns pass through. Every row is
    scanned on its own, whatever its id and however often it is repeated. A null text has no
    findings, and a text of any length is read whole. No rows give no rows.
    """
    scan = partial(_scan, reach)
    return add_columns(
        docs, lambda: scan, f"secrets {_FINDINGS}", make_valid_utf8(text_column())
    )


def redact_secrets(
    docs: DataFrame, reach: int = 200, placeholder: str = "[REDACTED]"
) -> DataFrame:
    """Like ``scan_secrets``, but also add ``redacted_text``, which is null for a null text.

    In it, one ``placeholder`` stands for each run of findings that overlap or touch.
    """

    def redact(column: pa.Array) -> pa.StructArray:
        secrets = _scan(reach, column).field("secrets")
        changes = pc.greater(pc.list_value_length(secrets), 0)
        changed = zip(
            column.filter(changes).to_pylist(), secrets.filter(changes).to_pylist()
        )
        texts = pa.array([_blanked(*row, placeholder) for row in changed], column.type)
        return structs(
            secrets=secrets, redacted_text=pc.replace_with_mask(column, changes, texts)
        )

    fields = f"secrets {_FINDINGS}, redacted_text string"
    return add_columns(docs, lambda: redact, fields, make_valid_utf8(text_column()))


def _scan(reach: int, column: pa.Array) -> pa.StructArray:
    counts = np.zeros(len(column), np.int64)
    findings = []
    for row in pc.indices_nonzero(pc.match_substring_regex(column, _HINT)).to_pylist():
        found = find_credentials(column[row].as_py(), reach)
        counts[row] = len(found)
        findings += found
    return structs(secrets=lists(pa.array(findings, _FINDING), counts))


def _blanked(text: str, findings: list[dict], placeholder: str) -> str:
    pieces, done = [], 0
    for finding in findings:
        if finding["start"] > done or not pieces:
            pieces += [text[done : finding["start"]], placeholder]
        done = max(done, finding["end"])
    return "".join([*pieces, text[done:]])
