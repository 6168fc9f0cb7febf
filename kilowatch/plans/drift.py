"""Feature drift detection between live measures and a model's training data."""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from kilowatch.fields import MEASURES
from kilowatch.functions.expressions import sql_double
from kilowatch.operators.reshape import posexplode_columns
from kilowatch.operators.summaries import describe
from kilowatch.session import create_small_df
from kilowatch.sources.messages import decode_well_formed

BIN_COUNTS_SCHEMA = "position int, bin int, count bigint, total double"

# Bin edges in standard deviations from the archive's mean.
_BIN_EDGES = range(-3, 4)
_BINS = range(len(_BIN_EDGES) + 1)
# Chi-squared critical value for seven degrees of freedom at p = 1e-5.
_CHI_SQUARE_THRESHOLD = 35.3


@dataclass(frozen=True)
class Drift:
    """Drift metrics for one measure: mean shift in archive standard deviations, and PSI."""

    column_name: str
    archive_values: int
    live_values: int
    mean_shift: float | None = None
    psi: float | None = None


class Baseline:
    """The archive's distribution of each measure, in eight bins around its mean."""

    def __init__(self, archive: DataFrame) -> None:
        stats = {row.column_name: row for row in describe(archive, MEASURES).collect()}
        self._summaries = [stats[name] for name in MEASURES]
        self._counts = self.bin_counts(archive).collect()

    def bin_counts(self, readings: DataFrame) -> DataFrame:
        """Count and sum non-null values per measure and bin. Results are additive across batches."""

        def edges_sql(row: Row) -> str:
            edges = (
                (row.mean or 0.0) + sigmas * (row.stddev or 0.0)
                for sigmas in _BIN_EDGES
            )
            return ", ".join(map(sql_double, edges))

        all_edges = f"array({', '.join(map(edges_sql, self._summaries))})"
        measure_edges = (
            f"{all_edges}[position * {len(_BIN_EDGES)} + {k}]"
            for k in range(len(_BIN_EDGES))
        )
        bin_index = " + ".join(f"int(value >= {edge})" for edge in measure_edges)
        return (
            posexplode_columns(readings, MEASURES)
            .filter("value IS NOT NULL")
            .groupBy("position", F.expr(bin_index).alias("bin"))
            .agg(F.count("*").alias("count"), F.sum("value").alias("total"))
        )

    def compare(self, live_counts: DataFrame) -> list[Drift]:
        """Compute each measure's drift from the `bin_counts` of live readings."""
        live_rows = live_counts.collect()
        drifts = []
        for position, summary in enumerate(self._summaries):
            archive = _counts_by_bin(self._counts, position)
            live = _counts_by_bin(live_rows, position)
            base_fields = summary.column_name, archive.total(), live.total()
            if not live or not summary.stddev:
                drifts.append(Drift(*base_fields))
                continue
            mean = (
                sum(row.total for row in live_rows if row.position == position)
                / live.total()
            )
            mean_shift = (mean - summary.mean) / summary.stddev
            drifts.append(
                Drift(*base_fields, mean_shift, _stability_index(archive, live))
            )
        return drifts

    def significant_shifts(self, live_counts: Sequence[Row]) -> dict[str, float]:
        """Return the PSI of each measure with statistically significant drift.

        `Drift.psi` is unreliable for short windows: the 0.5 pseudocount weighs far more in their
        empty bins than in a large archive's. Both histograms are therefore first scaled to the
        same sample size.
        """
        shifts = {}
        for position, summary in enumerate(self._summaries):
            archive = _counts_by_bin(self._counts, position)
            live = _counts_by_bin(live_counts, position)
            if (
                live
                and summary.stddev
                and (psi := significant_stability_index(archive, live))
            ):
                shifts[summary.column_name] = psi
        return shifts


def _counts_by_bin(counts: Iterable[Row], position: int) -> Counter:
    return Counter(
        {row.bin: row["count"] for row in counts if row.position == position}
    )


def _stability_index(archive: Mapping[int, int], live: Mapping[int, int]) -> float:
    """Compute the population stability index (PSI), with a 0.5 pseudocount to avoid empty bins."""

    def proportions(counts: Mapping[int, int]) -> list[float]:
        return [
            (counts[k] + 0.5) / (sum(counts.values()) + 0.5 * len(_BINS)) for k in _BINS
        ]

    return sum(
        (q - p) * math.log(q / p)
        for p, q in zip(proportions(archive), proportions(live))
    )


def significant_stability_index(archive: Counter, live: Counter) -> float | None:
    """Return the PSI of two histograms scaled to equal size, or None if it is not significant."""
    size = min(archive.total(), live.total())
    scaled = (
        {k: counts[k] * size / counts.total() for k in _BINS}
        for counts in (archive, live)
    )
    psi = _stability_index(*scaled)
    return (
        psi
        if psi > _CHI_SQUARE_THRESHOLD * (1 / archive.total() + 1 / live.total())
        else None
    )


def feature_drift(archive: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute the `Drift` of each measure in a message log against the archive baseline."""
    baseline = Baseline(archive)
    drifts = baseline.compare(
        baseline.bin_counts(decode_well_formed(messages, MEASURES))
    )
    schema = (
        "column_name string, archive_values bigint, live_values bigint, "
        "mean_shift double, psi double"
    )
    return create_small_df(archive.sparkSession, map(astuple, drifts), schema)
