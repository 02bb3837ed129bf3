"""The cleaning job: typed, filled, one row per case, with its peer-group threshold.

Order matters and follows the batch job: categorical nulls are filled on all
linked charges; the unit filter keeps four exact unit texts; fill medians are
taken over the kept charges; one charge represents each case; nulls take the
medians; cases above 100 years are dropped; and the 75th percentile of
sentence years is taken per peer group of the remaining cases.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketlens.functions.parse import (
    parse_float, parse_int, term_years, truncate_toward_zero, unit_kept,
)
from docketlens.operators.link import hot_keys
from docketlens.schemas import CHARGE_KEY, ENCODED_COLUMNS, LINKED_COLUMNS, PEER_GROUP

UNKNOWN = "unknown"

# Fill-median columns, in output order.
MEDIAN_COLUMNS = ["age_at_incident", "bond_amount_current", "commitment_term", "charge_count"]

# Relative accuracy of approximate quantiles: a rank error of at most n / 10000.
APPROX_ACCURACY = 10000


def fill_unknown(df: DataFrame, cols: list[str] = ENCODED_COLUMNS, value: str = UNKNOWN) -> DataFrame:
    """Replace nulls by ``value`` in the categorical columns; empty strings stay."""
    return df.fillna(value, subset=cols)


def with_parsed_numbers(linked: DataFrame) -> DataFrame:
    """Add typed readings of the numeric text fields of linked charge rows.

    ``_age``, ``_count`` and ``_term`` follow the integer rule, ``_bond`` the
    float rule; ``_years`` is the term in years and ``_kept`` the unit filter.
    The raw text columns are left untouched.
    """
    return linked.withColumns({
        "_age": parse_int("age_at_incident"),
        "_count": parse_int("charge_count"),
        "_term": parse_int("commitment_term"),
        "_bond": parse_float("bond_amount_current"),
    }).withColumns({
        "_years": term_years(F.col("_term"), F.col("commitment_unit")),
        "_kept": unit_kept("commitment_unit"),
    })


def median_inputs(kept: DataFrame) -> DataFrame:
    """The four fill-median inputs as doubles, named as their output columns."""
    return kept.select(
        F.col("_age").cast("double").alias("age_at_incident"),
        F.col("_bond").cast("double").alias("bond_amount_current"),
        F.col("_years").alias("commitment_term"),
        F.col("_count").cast("double").alias("charge_count"),
    )


def lower_quantile(c: str, p: float, exact: bool = True) -> F.Column:
    """The ceil(p*n)-th smallest non-null value: an observed value, never an interpolation.

    The exact form aggregates a count per distinct value (with partial
    aggregation), so its state grows with the number of distinct values, not
    rows.  The approximate form keeps a quantile sketch of bounded size.
    """
    if exact:
        return F.expr(f"percentile_disc({p}) WITHIN GROUP (ORDER BY `{c}`)")
    return F.percentile_approx(c, p, APPROX_ACCURACY).cast("double")


def fill_medians(values: DataFrame, exact: bool = True) -> DataFrame:
    """One row of lower medians of the four fill columns (nulls ignored)."""
    return values.agg(*[lower_quantile(c, 0.5, exact).alias(c) for c in MEDIAN_COLUMNS])


def collect_medians(medians: DataFrame) -> dict[str, float]:
    """Bring the one-row medians to the driver, failing on a column without values."""
    row = medians.first()
    values = row.asDict() if row is not None else {c: None for c in MEDIAN_COLUMNS}
    empty = [c for c in MEDIAN_COLUMNS if values.get(c) is None]
    if empty:
        raise ValueError(f"cannot fill missing values: no non-null value in {', '.join(empty)}")
    return {c: float(values[c]) for c in MEDIAN_COLUMNS}


def _choice_order() -> list[str]:
    """Columns deciding which charge represents a case, in priority order."""
    rest = [c for c in LINKED_COLUMNS if c not in CHARGE_KEY]
    return ["case_participant_id", "charge_version_id"] + rest


def one_row_per_case(kept: DataFrame, carry: list[str] = (), keys: list[str] = ("case_id",),
                     prefer: list[str] = ()) -> DataFrame:
    """The representative charge of each case, and how many kept charges it has.

    The chosen row has the smallest participant id, then charge version id,
    then the remaining linked columns in order (ascending, nulls first, text by
    code point).  The choice is a ``min`` over a struct, so the result does not
    depend on row order.  Rows are shuffled by case before they are sorted and
    grouped: the charges of a case are far apart, and grouping them first would
    sort every row in large scan tasks, and spill, to combine next to none.  Only
    cases that hold a large share of all rows are reduced before the shuffle, so
    that none of them is sorted or held whole in one task.
    Other ``keys`` choose per defendant, say; columns in ``prefer`` decide before
    all others, the smallest value first.
    """
    order = [c for c in _choice_order() if c not in keys]
    chosen = F.min(F.struct(*prefer, *order, *carry)).alias("_chosen")

    def choose(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*keys).agg(chosen, F.count(F.lit(1)).alias("n_rows")).select(*keys, "_chosen.*", "n_rows")

    hot = hot_keys([kept], keys)[0]
    if not hot:
        return choose(kept.repartition(*keys))
    is_hot = F.xxhash64(*keys).isin(hot)
    return choose(kept.filter(~is_hot).repartition(*keys)).unionByName(choose(kept.filter(is_hot)))


def peer_thresholds(clean: DataFrame, p: float = 0.75, exact: bool = True,
                    keys: list[str] = PEER_GROUP, value: str = "commitment_term") -> DataFrame:
    """Per peer group: its size and the ceil(p*n)-th smallest sentence."""
    return (clean.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n_cases"),
                 lower_quantile(value, p, exact).alias("nth_percentile")))


@dataclass
class CleanTables:
    """Results of the cleaning job."""

    clean: DataFrame
    medians: dict[str, float]


def kept_medians(linked: DataFrame, exact: bool = True) -> dict[str, float]:
    """The fill medians over the linked charges that pass the unit filter."""
    return collect_medians(fill_medians(median_inputs(with_parsed_numbers(linked).filter("_kept")), exact))


def chosen_charges(linked: DataFrame, keys: list[str] = ("case_id",), longest_first: bool = False) -> DataFrame:
    """The charge that represents each of ``keys`` among those that pass the unit filter.

    It has its text as linked and the typed readings beside it.  With ``longest_first``
    it is the charge with the longest sentence, charges without a term coming last.
    """
    kept, prefer = linked.filter(unit_kept("commitment_unit")), []
    if longest_first:
        years = F.col("_years")
        kept = with_parsed_numbers(kept).withColumns({"_no_years": years.isNull(), "_shorter": -years})
        prefer = ["_no_years", "_shorter"]
    return with_parsed_numbers(one_row_per_case(kept, (), keys, prefer).select(*LINKED_COLUMNS))


def clean_cases(linked: DataFrame, medians: dict[str, float] | None = None,
                exact: bool = True, term_cap: float = 100.0, p: float = 0.75,
                chosen: DataFrame | None = None) -> CleanTables:
    """Run the cleaning steps over linked charge rows.

    Returns the clean table (one row per case, the linked columns typed and
    filled, plus ``nth_percentile``) and the fill medians used.  The medians are
    collected once (four numbers) and enter the plan as literals.  The chosen
    charges are read twice, for the thresholds and for the rows; ``chosen`` hands
    over charges that were chosen and saved before.
    """
    if medians is None:
        medians = kept_medians(linked, exact)
    cases = fill_unknown(chosen_charges(linked) if chosen is None else chosen)
    typed = cases.withColumns({
        "age_at_incident": F.coalesce(F.col("_age").cast("double"),
                                      F.lit(medians["age_at_incident"])),
        "charge_count": F.coalesce(F.col("_count").cast("double"),
                                   F.lit(medians["charge_count"])),
        "bond_amount_current": F.coalesce(F.col("_bond").cast("double"),
                                          F.lit(medians["bond_amount_current"])),
        "commitment_term": F.coalesce(truncate_toward_zero(F.col("_years")),
                                      F.lit(medians["commitment_term"])),
    }).filter(F.col("commitment_term") <= term_cap).select(*LINKED_COLUMNS)

    thresholds = peer_thresholds(typed, p, exact).drop("n_cases")
    clean = typed.join(thresholds, PEER_GROUP, "inner").select(*LINKED_COLUMNS, "nth_percentile")
    return CleanTables(clean=clean, medians=medians)
