"""Detect license statements using an ordered list of signature rules.

Each text is normalized and split into words. A keyword prefilter selects the rules to evaluate, and most texts
trigger none. Detections contained in a higher-priority detection are then suppressed, so "GNU Lesser General Public
License, version 2.1" counts only as that license, and not as the three less specific names it contains.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from forecourt.llm.batches import map_text
from forecourt.llm.license_rules import LICENSE_PREFIXES, RULE_GROUPS
from forecourt.session import repartition_for_parsing

_DETECTION_SCHEMA = "rule:int,label:string,first_word:bigint,last_word:bigint,confidence:double,suppressed:boolean"
_SCAN_SCHEMA = f"struct<n_words:bigint,detections:array<struct<{_DETECTION_SCHEMA}>>>"
# Normalization lowercases A-Z and replaces non-alphanumeric ASCII characters with spaces.
_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)


@dataclass(frozen=True)
class LicenseRule:
    """A regex over lowercase, space-separated words. Every match must contain one of the ``keywords``."""

    label: str
    keywords: tuple[str, ...]
    pattern: str
    confidence: float


def parse_rules(groups: Iterable[tuple[float, str]] = RULE_GROUPS) -> list[LicenseRule]:
    """Parse rule tables in the :mod:`forecourt.llm.license_rules` format, defaulting to the built-in tables."""
    rules = []
    prefix_lookbehind = "|".join(f"(?<= {prefix} )" for prefix in LICENSE_PREFIXES)
    for confidence, table in groups:
        for line in filter(None, re.sub(r"\n +", " ", table).splitlines()):
            label, keywords, pattern = line.split(maxsplit=2)
            pattern = pattern.replace("V", "(?:version |ver |v ?)?").replace(
                "@", f"(?:{prefix_lookbehind})"
            )
            pattern = re.sub(
                r"(?: \.\.\.)+",
                lambda match: rf"(?: \S+){{0,{12 * match[0].count(' ')}}}?",
                pattern,
            )
            rules.append(
                LicenseRule(label, tuple(keywords.split("|")), pattern, confidence)
            )
    return rules


class LicenseScanner:
    """Match license rules against text. Earlier rules have higher priority."""

    def __init__(self, rules: Sequence[LicenseRule]):
        self._rules = list(rules)
        self._patterns = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        self._gated_by: dict[bytes, list[int]] = {}
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                self._gated_by.setdefault(keyword.encode(), []).append(rule_id)
        self._keywords = frozenset(self._gated_by)

    def scan(self, text: bytes) -> dict:
        """Return the word count of a UTF-8 text and its detections, sorted by position."""
        words = text.translate(_NORMALIZATION_TABLE).split()
        candidates = {
            rule_id
            for keyword in self._keywords.intersection(words)
            for rule_id in self._gated_by[keyword]
        }
        normalized_text = b" ".join([b"", *words, b""]) if candidates else b""
        detections = [
            detection
            for rule_id in candidates
            for detection in self._matches(rule_id, normalized_text)
        ]
        detections.sort(
            key=lambda detection: (
                detection["first_word"],
                -detection["last_word"],
                detection["rule"],
            )
        )
        _suppress_contained(detections)
        return {"n_words": len(words), "detections": detections}

    def _matches(self, rule_id: int, normalized_text: bytes) -> Iterator[dict]:
        rule = self._rules[rule_id]
        first_word = 0
        offset = 0
        for match in self._patterns[rule_id].finditer(normalized_text):
            first_word = first_word + normalized_text.count(b" ", offset, match.start())
            offset = match.start()
            last_word = first_word + match[0].count(b" ") - 1
            yield dict(
                rule=rule_id,
                label=rule.label,
                first_word=first_word,
                last_word=last_word,
                confidence=rule.confidence,
            )


def scan_licenses(
    docs: DataFrame, rules: Sequence[LicenseRule] | None = None
) -> DataFrame:
    """Scan the full text of each row and return its ``doc_id``, ``n_words`` and license ``detections``.

    ``rules`` defaults to the result of :func:`parse_rules`. A word is a run of ASCII alphanumeric or non-ASCII
    characters. Each detection has a ``rule`` index, ``label``, zero-based ``first_word`` and ``last_word``,
    ``confidence`` and a ``suppressed`` flag. Null text has a word count of zero. Duplicate rows and rows with
    null IDs are scanned like any other, and no shuffle is required.
    """
    scanner = LicenseScanner(parse_rules() if rules is None else rules)
    arrow_type = to_arrow_type(DataType.fromDDL(_SCAN_SCHEMA))
    scan_col = map_text(
        "text",
        lambda texts: pa.array(
            map(scanner.scan, texts.cast(pa.binary()).to_pylist()), arrow_type
        ),
        _SCAN_SCHEMA,
    )
    return (
        repartition_for_parsing(docs)
        .select("doc_id", scan_col.alias("scan"))
        .select("doc_id", "scan.*")
    )


def _suppress_contained(detections: list[dict]) -> None:
    """Flag, in place, detections that are contained in a higher-priority detection.

    The input must be sorted by start position, longest first. Matches of the same rule never overlap, so the
    sweep's active list stays small.
    """
    active: list[dict] = []
    for detection in detections:
        active = [
            other for other in active if other["last_word"] >= detection["first_word"]
        ]
        detection["suppressed"] = any(
            other["last_word"] >= detection["last_word"]
            and other["rule"] < detection["rule"]
            for other in active
        )
        if not detection["suppressed"]:
            active.append(detection)
