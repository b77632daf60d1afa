"""Detect license notices anywhere in a text.

Each text is split into shingle windows with 50% overlap. Their MinHash LSH band keys are looked up in an index of
every window of every template, and the candidate templates are then verified exactly. The index is shipped with the
tasks, so a scan is a single pass with no shuffle, and its cost is nearly independent of the number of templates.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_distinct, sort_array

from orderloom.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    concat_ranges,
)
from orderloom.llm.license_templates import TEMPLATES, LicenseTemplate
from orderloom.llm.tasks import apply_text_udf
from orderloom.llm.words import TokenizedTexts

SHINGLE_WORDS = 3
CONTAINMENT_THRESHOLD = 0.8
MISS_PROBABILITY = 1e-4
# Limits the size of the index sent to the executors (about 250 bytes per word).
MAX_TEMPLATE_WORDS = 250_000

# Each template is indexed at the largest width for which an edited copy still has a window reaching _MIN_SIMILARITY.
_WINDOW_WIDTHS = (8, 4, 1)
_MIN_SIMILARITY = 0.6
_BAND_ROWS = 2
_PREFILTER_BITS = 22
_MATCHES_SCHEMA = (
    "array<struct<license: string, containment: double, start: bigint, stop: bigint>>"
)


class LicenseMatch(NamedTuple):
    license: str
    containment: float
    start: int
    stop: int


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    containment: float = CONTAINMENT_THRESHOLD,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return ``(doc_id, licenses, matches)`` for each row. Both arrays are empty for null or blank text.

    A template matches a passage of up to 1.5 times its length that contains at least a ``containment`` fraction of its
    shingles, ignoring case and punctuation. ``matches`` holds the word offsets of each template's best passage (the
    earliest on ties), unless it overlaps a better match. Verbatim copies are always found, and copies with substituted
    words are missed with probability at most ``miss_probability``. IDs are passed through and may be null or duplicated.
    """
    matches = match_licenses(
        "text", TemplateIndex(templates, containment, miss_probability)
    )
    scanned = docs.select("doc_id", matches.alias("matches"))
    return scanned.select(
        "doc_id",
        sort_array(array_distinct("matches.license")).alias("licenses"),
        "matches",
    )


def match_licenses(text: Column | str, index: TemplateIndex) -> Column:
    match_type = pa.struct(
        {
            "license": pa.string(),
            "containment": pa.float64(),
            "start": pa.int64(),
            "stop": pa.int64(),
        }
    )
    return apply_text_udf(
        lambda texts: pa.array(index.scan(texts), pa.list_(match_type)),
        text,
        _MATCHES_SCHEMA,
    )


def similarity_lower_bound(num_shingles: int, width: int, containment: float) -> float:
    """Return a lower bound on the best Jaccard similarity between aligned windows of a template and its copy.

    Missing shingles are spread over the copy's disjoint windows, so at least one window loses no more than the average.
    """
    num_disjoint_windows = (num_shingles - _stride(width) + 1) // width
    if num_disjoint_windows < 1:
        return 0.0
    missing_per_window = (
        num_shingles - _required_shingle_count(num_shingles, containment)
    ) // num_disjoint_windows
    return max(width - missing_per_window, 0) / (width + missing_per_window)


def required_band_count(similarity: float, miss_probability: float) -> int:
    """Return the number of LSH bands that keeps the false negative rate at ``similarity`` within ``miss_probability``."""
    return (
        1
        if similarity == 1
        else math.ceil(math.log(miss_probability, 1 - similarity**_BAND_ROWS))
    )


class TemplateIndex:
    """LSH index that maps the sorted band keys of all template windows to their templates."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        containment: float = CONTAINMENT_THRESHOLD,
        miss_probability: float = MISS_PROBABILITY,
    ):
        words = TokenizedTexts.plain(
            pa.array([template.text for template in templates], pa.string())
        )
        if (
            not templates
            or words.counts.min() < SHINGLE_WORDS
            or words.counts.sum() > MAX_TEMPLATE_WORDS
        ):
            raise ValueError(
                f"give templates of {SHINGLE_WORDS} words or more, {MAX_TEMPLATE_WORDS} at most in all"
            )
        shingles, counts = words.shingles(SHINGLE_WORDS)
        self.containment = containment
        self.licenses = [template.license for template in templates]
        self.shingles = np.split(shingles, lengths_to_offsets(counts)[1:-1])

        widths, self.bands = [], {}
        for count in counts.tolist():
            similarities = {
                width: similarity_lower_bound(count, width, containment)
                for width in _WINDOW_WIDTHS
            }
            width = next(
                width
                for width in _WINDOW_WIDTHS
                if similarities[width] >= _MIN_SIMILARITY
            )
            widths.append(width)
            self.bands[width] = max(
                self.bands.get(width, 0),
                required_band_count(similarities[width], miss_probability),
            )

        keys = [
            np.unique(
                np.concatenate(
                    list(
                        _compute_band_keys(
                            template_shingles, width, 1, self.bands[width]
                        )
                    )
                )
            )
            for template_shingles, width in zip(self.shingles, widths)
        ]
        order = np.argsort(np.concatenate(keys))
        self.keys = np.concatenate(keys)[order]
        self.templates = np.repeat(
            np.arange(len(keys), dtype=np.int32), list(map(len, keys))
        )[order]
        self.sieve = np.zeros(1 << _PREFILTER_BITS, bool)
        self.sieve[self.keys >> 64 - _PREFILTER_BITS] = True

    def scan(self, texts: pa.Array) -> list[list[LicenseMatch]]:
        shingles, counts = TokenizedTexts.plain(texts).shingles(SHINGLE_WORDS)
        offsets = lengths_to_offsets(counts)
        matches = defaultdict(list)
        for row, template_id in self.candidates(shingles, counts):
            if match := self.best_passage(
                shingles[offsets[row] : offsets[row + 1]], template_id
            ):
                matches[row].append(match)
        return [
            _resolve_overlapping_matches(matches[row]) if row in matches else []
            for row in range(len(texts))
        ]

    def candidates(
        self, shingles: np.ndarray, counts: np.ndarray
    ) -> list[tuple[int, int]]:
        """Return the ``(row, template_id)`` pairs that collide in at least one band."""
        # Pad and align each text to a window boundary so that adjacent texts cannot affect its windows.
        max_width = max(_WINDOW_WIDTHS)
        offsets = lengths_to_offsets((counts // max_width + 2) * max_width)
        padded = np.zeros(offsets[-1], np.uint64)
        padded[concat_ranges(offsets[:-1], counts)] = shingles

        pairs = []
        for width, num_bands in self.bands.items():
            for keys in _compute_band_keys(padded, width, _stride(width), num_bands):
                windows = np.flatnonzero(
                    self.sieve[(keys >> 64 - _PREFILTER_BITS).view(np.int64)]
                )
                starts, stops = (
                    np.searchsorted(self.keys, keys[windows], side)
                    for side in ("left", "right")
                )
                rows = (
                    np.searchsorted(offsets, windows * _stride(width), side="right") - 1
                )
                template_ids = self.templates[concat_ranges(starts, stops - starts)]
                pairs.append(
                    np.unique(
                        np.repeat(rows, stops - starts) * len(self.licenses)
                        + template_ids
                    )
                )
        return [
            divmod(pair, len(self.licenses))
            for pair in np.unique(np.concatenate(pairs)).tolist()
        ]

    def best_passage(
        self, shingles: np.ndarray, template_id: int
    ) -> LicenseMatch | None:
        """Return the passage with the most distinct template shingles, or None if it is below the threshold."""
        template_shingles = np.unique(self.shingles[template_id])
        min_overlap = _required_shingle_count(len(template_shingles), self.containment)
        max_span = len(self.shingles[template_id]) * 3 // 2
        positions = np.flatnonzero(
            template_shingles.take(
                np.searchsorted(template_shingles, shingles), mode="clip"
            )
            == shingles
        )
        values = shingles[positions].tolist()
        positions = positions.tolist()
        best_match = None
        window_counts = Counter()
        left = 0
        for position, value in zip(positions, values):
            window_counts[value] += 1
            while (
                position - positions[left] >= max_span
                or window_counts[values[left]] > 1
            ):
                window_counts[values[left]] -= 1
                if not window_counts[values[left]]:
                    del window_counts[values[left]]
                left += 1
            if len(window_counts) >= min_overlap:
                best_match = LicenseMatch(
                    self.licenses[template_id],
                    len(window_counts) / len(template_shingles),
                    positions[left],
                    position + SHINGLE_WORDS,
                )
                min_overlap = len(window_counts) + 1
        return best_match


def _stride(width: int) -> int:
    return max(width // 2, 1)


def _required_shingle_count(num_shingles: int, containment: float) -> int:
    return math.ceil(round(num_shingles * containment, 9))


def _compute_band_keys(
    shingles: np.ndarray, width: int, stride: int, num_bands: int
) -> Iterator[np.ndarray]:
    """Yield, for each band, the keys of sliding windows of ``width`` shingles taken every ``stride`` positions."""
    # Use one row per offset within a stride so that the minima are vectorized over whole rows.
    strided = np.ascontiguousarray(shingles.astype(np.uint32).reshape(-1, stride).T)
    num_windows = strided.shape[1] - width // stride + 1
    multipliers = (
        mix64(np.arange(1, num_bands * _BAND_ROWS + 1))
        .astype(np.uint32)
        .reshape(num_bands, _BAND_ROWS)
        | 1
    )
    for band, band_multipliers in enumerate(multipliers):
        keys = np.full(num_windows, width << 48 | band << 32, np.uint64)
        for multiplier in band_multipliers:
            min_hashes = (strided * multiplier).min(axis=0)
            keys += np.minimum.reduce(
                [
                    min_hashes[step : step + num_windows]
                    for step in range(width // stride)
                ]
            )
            keys *= GOLDEN_RATIO_64
        yield keys


def _resolve_overlapping_matches(matches: list[LicenseMatch]) -> list[LicenseMatch]:
    """Keep only the best of any overlapping matches, since notices of related licenses differ by just a word or two."""
    selected: list[LicenseMatch] = []
    for match in sorted(
        matches,
        key=lambda match: (-match.containment, match.start - match.stop, match.license),
    ):
        if all(
            match.stop <= other.start or other.stop <= match.start for other in selected
        ):
            selected.append(match)
    return sorted(selected, key=lambda match: match.start)
