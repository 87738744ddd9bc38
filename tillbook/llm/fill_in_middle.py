"""Fill-in-the-middle (FIM) examples (Bavarian et al., 2022): a text's middle moves to the end, marked by sentinels.

Texts are split at unit boundaries, where a unit is a run of ASCII letters or any other single character. Each task
stores the boundaries for a batch of texts in one :class:`BoundarySet`. Rank queries at both ends of a text give its
unit count, and two select queries convert the sampled unit indices to offsets. Sampling and reordering run in the JVM,
and no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.boundary_set import BoundarySet
from tillbook.llm.tasks import Batches, map_batches, get_texts

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"
_SEGMENT_ORDER_BY_FORM = {
    PREFIX_FIRST: ("prefix", "suffix", "middle"),
    SUFFIX_FIRST: ("suffix", "prefix", "middle"),
}


@dataclass(frozen=True)
class InfillingConfig:
    """FIM settings: ``rate_percent`` of texts are transformed, and ``suffix_first_percent`` of those are suffix-first.

    Change ``seed`` to sample different split points and forms, for example for each epoch.
    """

    seed: int = 1
    rate_percent: int = 90
    suffix_first_percent: int = 20
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def __post_init__(self) -> None:
        tokens = self.sentinels.values()
        overlaps = (
            left.endswith(right[:n])
            for left, right in product(tokens, tokens)
            for n in range(1, len(right))
        )
        if any(left in right for left, right in permutations(tokens, 2)) or any(
            overlaps
        ):
            raise ValueError(
                "No sentinel may hold another or end as one begins, or a text could not be restored"
            )

    @property
    def sentinels(self) -> dict[str, str]:
        return {"prefix": self.prefix, "suffix": self.suffix, "middle": self.middle}


def fill_in_middle(
    docs: DataFrame, config: InfillingConfig = InfillingConfig()
) -> DataFrame:
    """Build one FIM example per row: ``doc_id``, ``n_units``, ``form``, ``prefix_chars``, ``middle_chars``, ``output``.

    The split points and form are derived from the SHA-256 of the seed and the id, so duplicate rows and retried tasks
    produce the same example. A null id is hashed as an empty string. Equal split points give an empty middle.

    Texts that are null, empty, contain a sentinel or are not sampled keep the form ``plain``: both lengths are null and
    the output is the original text, or an empty string for null. Other columns are ignored, and empty input produces an
    empty result. Very long texts are processed whole, in time and memory linear in their length.
    """
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{config.seed}:"), docs["doc_id"].cast("string")), 256
    )
    draws = F.array(
        *(
            F.conv(F.substring(digest, 1 + 8 * n, 8), 16, 10).cast("long")
            for n in range(4)
        )
    )
    with_draws = docs.select(
        "doc_id",
        F.coalesce(docs["text"], F.lit("")).alias("text"),
        draws.alias("draws"),
    )
    with_splits = map_batches(
        with_draws,
        _compute_split_points,
        f"{with_draws.schema.toNullable().toDDL()}, n_units long, start long, end long",
    )

    text = F.col("text")
    start = F.col("start")
    end = F.col("end")
    draws = F.col("draws")
    contains_sentinel = F.greatest(
        *(text.contains(sentinel) for sentinel in config.sentinels.values())
    )
    form = (
        F.when(
            (text == "") | contains_sentinel | (draws[2] % 100 >= config.rate_percent),
            PLAIN,
        )
        .when(draws[3] % 100 < config.suffix_first_percent, SUFFIX_FIRST)
        .otherwise(PREFIX_FIRST)
    )
    segments = {
        "prefix": F.left(text, start),
        "middle": F.substr(text, start + 1, end - start),
        "suffix": F.substr(text, end + 1),
    }
    outputs_by_form = {
        name: F.concat(
            *(
                column
                for segment in order
                for column in (F.lit(config.sentinels[segment]), segments[segment])
            )
        )
        for name, order in _SEGMENT_ORDER_BY_FORM.items()
    }
    return with_splits.withColumn("form", form).select(
        "doc_id",
        "n_units",
        "form",
        F.when(F.col("form") != PLAIN, start).alias("prefix_chars"),
        F.when(F.col("form") != PLAIN, end - start).alias("middle_chars"),
        _select_by_form(F.col("form"), outputs_by_form, text).alias("output"),
    )


def restore_original_text(
    output: Column, form: Column, config: InfillingConfig = InfillingConfig()
) -> Column:
    """Reconstruct the exact original text from a FIM example."""
    texts_by_form = {}
    for name, (first, second, last) in _SEGMENT_ORDER_BY_FORM.items():
        first_sentinel, second_sentinel, last_sentinel = (
            config.sentinels[segment] for segment in (first, second, last)
        )
        segments = {
            first: F.substr(
                F.substring_index(output, second_sentinel, 1),
                F.lit(len(first_sentinel) + 1),
            ),
            second: F.substring_index(
                F.substring_index(output, last_sentinel, 1), second_sentinel, -1
            ),
            last: F.substring_index(output, last_sentinel, -1),
        }
        texts_by_form[name] = F.concat(
            segments["prefix"], segments["middle"], segments["suffix"]
        )
    return _select_by_form(form, texts_by_form, output)


def find_unit_boundaries(texts: list[str]) -> tuple[BoundarySet, np.ndarray]:
    """Return the unit boundaries and per-text offsets within the concatenated texts, both in code points."""
    offsets = np.cumsum([0, *map(len, texts)])
    characters = np.frombuffer(
        "".join(texts).encode("ascii", "replace").lower(), np.uint8
    )
    is_letter = (characters >= ord("a")) & (characters <= ord("z"))
    is_boundary = np.ones(len(characters) + 1, bool)
    is_boundary[1:-1] = ~(is_letter[:-1] & is_letter[1:])
    is_boundary[offsets] = True
    return BoundarySet(is_boundary), offsets


def _compute_split_points(batches: Batches) -> Batches:
    for batch in filter(len, batches):
        boundaries, text_offsets = find_unit_boundaries(get_texts(batch))
        unit_offsets = boundaries.rank(text_offsets)
        n_units = np.diff(unit_offsets)
        draws = batch["draws"].flatten().to_numpy().reshape(len(batch), -1)
        split_indices = np.sort(draws[:, :2] % (n_units[:, None] + 1)).T
        start, end = (
            boundaries.select(unit_offsets[:-1] + split_indices) - text_offsets[:-1]
        )
        yield pa.record_batch(
            [*batch.columns, n_units, start, end],
            [*batch.schema.names, "n_units", "start", "end"],
        )


def _select_by_form(
    form: Column, values_by_form: dict[str, Column], default: Column
) -> Column:
    return F.coalesce(
        *(F.when(form == name, value) for name, value in values_by_form.items()),
        default,
    )
