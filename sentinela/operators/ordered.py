"""Order-dependent repairs that stay distributed.

Carrying the last valid value forward, or imputing the median of the last
three valid values, depends on every earlier row.  A window without a
partition would move the whole table into one task, and a window partitioned
by site would put a hot site in one task.  Instead the ordered rows are cut
into *pieces* of about equal size: Spark samples the sort key and partitions the
rows by ranges of it, so a busy hour is split and quiet months share a piece.

1. a window runs inside each piece (many parallel sorts), and its rows are
   written once;
2. each piece is reduced to a constant-size summary (its last valid value, or
   its last three valid values);
3. a prefix over the summary table (one row per piece, small) gives each
   piece what it inherits from all earlier pieces;
4. that carry-in is joined back on the piece and merged with the state inside it.

The result equals a sequential scan over the whole order, whatever the
partitioning.  Only the summary table is ever ordered as a whole, and its size
is the number of pieces, not the number of rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentinela.sources.tables import written_once

_SEQ = "__seq"
_PIECE = "__piece"


def _in_pieces(df: DataFrame, by: list[str], order: list[Column]) -> DataFrame:
    """Rows with their piece of the order, and their number among their group's rows in that piece.

    Later rows of a group are in the same piece or a later one.
    """
    pieces = df.repartitionByRange(*by, *order).withColumn(_PIECE, F.spark_partition_id())
    return pieces.withColumn(_SEQ, F.row_number().over(Window.partitionBy(*by, _PIECE).orderBy(*order)))


def _prefix_before(by: list[str]):
    return Window.partitionBy(*by).orderBy(_PIECE).rowsBetween(Window.unboundedPreceding, -1)


def forward_fill(df: DataFrame, value: str, by: list[str], order: list[Column], out: str | None = None) -> DataFrame:
    """Replace a null ``value`` by the last earlier non-null value of its group.

    ``by`` names the grouping columns (null is a group like any other) and
    ``order`` the sort within a group, which must be total up to rows that carry
    equal values.  Leading nulls stay null.
    """
    upto = Window.partitionBy(*by, _PIECE).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = written_once(
        _in_pieces(df, by, order).withColumn("__local", F.last(value, ignorenulls=True).over(upto)), "forward-fill"
    )
    summary = rows.groupBy(*by, _PIECE).agg(F.max_by("__local", _SEQ).alias("__last"))
    carry = summary.select(
        *(F.col(c).alias(f"__by_{c}") for c in by), F.col(_PIECE).alias("__of"),
        F.last("__last", ignorenulls=True).over(_prefix_before(by)).alias("__carry"),
    )
    same = [F.col(c).eqNullSafe(F.col(f"__by_{c}")) for c in by]
    joined = rows.join(carry, reduce(Column.__and__, same, F.col(_PIECE) == F.col("__of")), "left")
    filled = joined.withColumn(out or value, F.coalesce("__local", "__carry"))
    return filled.drop("__local", "__carry", "__of", _PIECE, _SEQ, *(f"__by_{c}" for c in by))


def ordered_repair(
    df: DataFrame,
    order: list[Column],
    last_valid: dict[str, Column],
    median_of_last3: dict[str, Column],
) -> DataFrame:
    """Repair columns by global row order without a single-task window.

    ``last_valid`` maps an output column to a "valid value or null" expression:
    the output is that value when valid, else the latest valid value among
    earlier rows (null if there is none).

    ``median_of_last3`` maps an output column to a "valid value or null"
    expression: the output is that value when valid, else the middle of the
    last three valid *original* values among earlier rows (imputed values
    never count), or null when fewer than three exist.

    ``order`` must sort the rows as the repair requires; rows tied on it must
    be exact copies.
    """
    rows = _in_pieces(df, [], order)
    before = Window.partitionBy(_PIECE).orderBy(_SEQ).rowsBetween(Window.unboundedPreceding, -1)

    for name, expr in {**last_valid, **median_of_last3}.items():
        rows = rows.withColumn(f"__x_{name}", expr)

    # Last valid value strictly before each row, inside the piece.
    for name in last_valid:
        rows = rows.withColumn(f"__p_{name}", F.last(f"__x_{name}", ignorenulls=True).over(before))

    # Last three valid values strictly before each row, inside the piece,
    # built by three passes that each look one valid row further back.
    for name in median_of_last3:
        x = F.col(f"__x_{name}")
        rows = rows.withColumn(f"__p1_{name}", F.last(x, ignorenulls=True).over(before))
        pair = F.when(x.isNotNull(), F.struct(x.alias("a"), F.col(f"__p1_{name}").alias("b")))
        rows = rows.withColumn(f"__q_{name}", F.last(pair, ignorenulls=True).over(before))
        triple = F.when(
            x.isNotNull(),
            F.struct(
                x.alias("a"),
                F.col(f"__q_{name}.a").alias("b"),
                F.col(f"__q_{name}.b").alias("c"),
            ),
        )
        rows = rows.withColumn(f"__t_{name}", triple)
        rows = rows.withColumn(f"__r_{name}", F.last(f"__t_{name}", ignorenulls=True).over(before))

    rows = written_once(rows, "ordered-repair")

    # Piece summaries: the last valid value, and the last three valid values
    # in order, of each piece.
    aggs = []
    for name in last_valid:
        x = F.col(f"__x_{name}")
        aggs.append(F.max_by(x, F.when(x.isNotNull(), F.col(_SEQ))).alias(f"__s_{name}"))
    for name in median_of_last3:
        t = F.col(f"__t_{name}")
        aggs.append(F.max_by(t, F.when(t.isNotNull(), F.col(_SEQ))).alias(f"__s_{name}"))
    summary = rows.groupBy(_PIECE).agg(*aggs)

    prefix = _prefix_before([])
    carry_cols = [F.col(_PIECE)]
    for name in last_valid:
        carry_cols.append(F.last(f"__s_{name}", ignorenulls=True).over(prefix).alias(f"__c_{name}"))
    carry = summary.select(*carry_cols, *[F.col(f"__s_{n}") for n in median_of_last3])

    for name in median_of_last3:
        carry = _carry_last3(carry, name)

    out = rows.join(carry.drop(*[f"__s_{n}" for n in median_of_last3]), [_PIECE], "left")

    results = {}
    for name in last_valid:
        x = F.col(f"__x_{name}")
        results[name] = F.coalesce(x, F.col(f"__p_{name}"), F.col(f"__c_{name}"))
    for name in median_of_last3:
        x = F.col(f"__x_{name}")
        r = F.col(f"__r_{name}")
        local = F.filter(F.array(r["c"], r["b"], r["a"]), lambda v: v.isNotNull())
        inherited = F.coalesce(F.col(f"__c_{name}"), F.array().cast("array<double>"))
        merged = F.concat(inherited.cast("array<double>"), local.cast("array<double>"))
        last3 = F.when(F.size(merged) >= 3, F.slice(merged, -3, 3))
        results[name] = F.coalesce(x.cast("double"), F.element_at(F.sort_array(last3), 2))
    out = out.withColumns(results)
    helpers = [c for c in out.columns if c.startswith("__")]
    return out.drop(*helpers)


def _carry_last3(summary: DataFrame, name: str) -> DataFrame:
    """Add ``__c_<name>``: the last three valid values of all earlier pieces."""
    s = F.col(f"__s_{name}")
    own = F.filter(F.array(s["c"], s["b"], s["a"]), lambda v: v.isNotNull()).cast("array<double>")
    filled = summary.where(s.isNotNull()).select(_PIECE, own.alias("__own"))
    # Three non-empty pieces always hold at least three values, so the last
    # three values up to a piece come from it and the two non-empty ones before.
    w3 = Window.orderBy(_PIECE).rowsBetween(-2, Window.currentRow)
    recent = F.flatten(F.collect_list("__own").over(w3))
    upto = filled.select(
        _PIECE,
        F.when(F.size(recent) > 3, F.slice(recent, -3, 3)).otherwise(recent).alias(f"__upto_{name}"),
    )
    with_upto = summary.join(upto, [_PIECE], "left")
    return with_upto.withColumn(
        f"__c_{name}", F.last(f"__upto_{name}", ignorenulls=True).over(_prefix_before([]))
    ).drop(f"__upto_{name}")
