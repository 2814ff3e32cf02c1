"""Detect license notices in text, tolerating typos and OCR errors.

A notice that allows k edits is split into k + 1 seeds, so any match must contain at least one seed
exactly. An Aho-Corasick automaton finds all seeds in a single pass. Only the few words around each
hit are then verified with the ``regex`` library's fuzzy matching. No shuffle is required.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import pairwise
from typing import Any, NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tiffin.llm.frames import coalesce_empty

# License names, matched as exact phrases, mapped to their labels.
LICENSE_NAMES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Common wordings of short notices, mapped to their labels.
LICENSE_NOTICES = {
    "released under the mit license": "mit",
    "licensed under the mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "licensed under the apache license": "apache",
    "apache license version 2 0": "apache",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "released under the bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "licensed under cc by 4 0": "cc-by",
    "creative commons attribution": "cc-by",
    "licensed under cc by sa": "cc-by-sa",
    "creative commons attribution sharealike": "cc-by-sa",
    "licensed under cc by nc": "cc-by-nc",
    "creative commons attribution noncommercial": "cc-by-nc",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution noderivatives": "cc-by-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

_FINDINGS_SCHEMA = """
    doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string,
    labels string, score double,
    notices array<struct<label string, start long, end long, edits long>>
"""
# Lowercases A-Z and replaces non-alphanumeric ASCII bytes with spaces.
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
).lower()


class NoticeMatch(NamedTuple):
    """A notice matched at ``[start, end)`` of the normalized text, aligned to word boundaries."""

    notice: str
    start: int
    end: int
    edits: int


def scan_licenses(
    docs: DataFrame,
    notices: Mapping[str, str] = LICENSE_NOTICES,
    names: Mapping[str, str] = LICENSE_NAMES,
    chars_per_edit: int = 10,
    max_edits: int = 3,
) -> DataFrame:
    """Scan the full ``text`` of each document for license names and notices.

    Matching considers only words: runs of letters, digits and non-ASCII characters, with A-Z
    lowercased. A notice allows one edit per full ``chars_per_edit`` after its first character, up to
    ``max_edits``. When matches overlap, the longest notice is kept, after a penalty for edits.

    Returns ``doc_id``; ``n_words``; for name matches, their count ``n_base``, the word indices
    ``first_word`` and ``last_word`` at which the first and last start, and their ``base_labels``;
    ``labels`` for names and notices combined; ``score``, which is 1 if a name matches, else the
    unedited fraction of the best notice, else 0; and ``notices``, each with its ``label``,
    ``edits``, and span in code points of the original text.

    Null text is treated as empty and has no findings. Each input row produces one output row, even
    if its id is null or duplicated. Other columns are ignored, and empty input returns no rows.
    """
    labels = {
        normalize_text(notice).strip(" "): label for notice, label in notices.items()
    }
    allowed_edits = {
        notice: min((len(notice) - 1) // chars_per_edit, max_edits) for notice in labels
    }
    normalized_names = {normalize_text(name): label for name, label in names.items()}
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scan_text = partial(
            _scan_document, NoticeFinder(allowed_edits), labels, normalized_names
        )
        for batch in batches:
            rows = zip(batch["doc_id"].to_pylist(), batch["text"], strict=True)
            findings = [
                {"doc_id": doc_id, **scan_text(text.as_py())} for doc_id, text in rows
            ]
            yield pa.RecordBatch.from_pylist(findings, schema)

    texts = docs.select(
        col("doc_id").cast("long"), coalesce_empty("text").alias("text")
    )
    return texts.mapInArrow(scan_partition, _FINDINGS_SCHEMA)


def normalize_text(text: str) -> str:
    """Return the ASCII-lowercased words of a text, separated and surrounded by single spaces."""
    return b" ".join(
        [b"", *text.encode().translate(_NORMALIZATION_TABLE).split(), b""]
    ).decode()


class NoticeFinder:
    """Fuzzy matcher for normalized notices in normalized text, with an edit limit per notice."""

    def __init__(self, allowed_edits: Mapping[str, int]) -> None:
        self._patterns = {
            notice: [
                _compile_fuzzy_pattern(notice, edits) for edits in range(max_edits + 1)
            ]
            for notice, max_edits in allowed_edits.items()
        }
        seeds = defaultdict(list)
        for notice, max_edits in allowed_edits.items():
            for start, end in pairwise(
                len(notice) * n // (max_edits + 1) for n in range(max_edits + 2)
            ):
                seeds[notice[start:end]].append((notice, end - 1, max_edits))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seeds.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def all_matches(self, normalized: str) -> Iterator[NoticeMatch]:
        """Yield every word-aligned span within a notice's edit limit, with its edit distance."""
        candidates = {
            (notice, start)
            for hit_end, entries in (
                self._seeds.iter(normalized) if self._patterns else ()
            )
            for notice, seed_end, max_edits in entries
            for start in range(
                max(hit_end - seed_end - max_edits, 1),
                hit_end - seed_end + max_edits + 1,
            )
            if normalized.startswith(" ", start - 1)
        }
        for notice, start in candidates:
            patterns = self._patterns[notice]
            for length_delta in range(1 - len(patterns), len(patterns)):
                if not normalized.startswith(
                    " ", end := start + len(notice) + length_delta
                ):
                    continue
                for edits in range(abs(length_delta), len(patterns)):
                    if patterns[edits].fullmatch(normalized[start:end]):
                        yield NoticeMatch(notice, start, end, edits)
                        break

    def best_matches(self, normalized: str) -> list[NoticeMatch]:
        """Greedily select the best non-overlapping matches and return them in text order."""
        covered, selected = bytearray(len(normalized)), []
        for match in sorted(self.all_matches(normalized), key=_match_sort_key):
            if not any(covered[match.start : match.end]):
                covered[match.start : match.end] = b"\1" * (match.end - match.start)
                selected.append(match)
        return sorted(selected, key=lambda match: match.start)


def _compile_fuzzy_pattern(notice: str, edits: int) -> regex.Pattern:
    return regex.compile(f"(?:{regex.escape(notice)}){{e<={edits}}}")


def _match_sort_key(match: NoticeMatch) -> tuple[int, NoticeMatch]:
    return 3 * match.edits - len(match.notice), match


def _scan_document(
    finder: NoticeFinder, labels: Mapping[str, str], names: Mapping[str, str], text: str
) -> dict[str, Any]:
    normalized = normalize_text(text)
    name_hits = [
        (pos, label)
        for name, label in names.items()
        for pos in _find_occurrences(normalized, name)
    ]
    name_labels = {label for _, label in name_hits}
    matches = finder.best_matches(normalized)
    original_offsets = _map_to_original_offsets(text) if matches else []
    best_score = max(
        (1 - match.edits / len(match.notice) for match in matches), default=0.0
    )
    return {
        "n_words": normalized.count(" ") - 1,
        "n_base": len(name_hits),
        "first_word": (
            normalized.count(" ", 0, min(name_hits)[0]) if name_hits else None
        ),
        "last_word": normalized.count(" ", 0, max(name_hits)[0]) if name_hits else None,
        "base_labels": ",".join(sorted(name_labels)),
        "labels": ",".join(
            sorted(name_labels | {labels[match.notice] for match in matches})
        ),
        "score": 1.0 if name_hits else best_score,
        "notices": [
            (
                labels[notice],
                original_offsets[start - 1],
                original_offsets[end - 2] + 1,
                edits,
            )
            for notice, start, end, edits in matches
        ],
    }


def _find_occurrences(normalized: str, name: str) -> Iterator[int]:
    pos = -1
    while (pos := normalized.find(name, pos + 1)) >= 0:
        yield pos


def _map_to_original_offsets(text: str) -> np.ndarray:
    """Return the offset in ``text`` of each normalized character, excluding the leading space."""
    translated = text.encode().translate(_NORMALIZATION_TABLE).decode()
    in_word = np.frombuffer(translated.encode("utf-32-le"), np.uint32) != ord(" ")
    return np.flatnonzero(in_word | np.append(False, in_word[:-1]))
