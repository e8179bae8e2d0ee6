"""The feature engine: declared features become one grouped aggregate plus table features.

Built-in methods and their Spark form:

``max``        max(num(col)), null when every value is missing
``sum``        coalesce(sum(num(col)), 0)
``nunique``    count(DISTINCT col) over the raw strings
``isin``       sum of a membership flag: lines whose ``col`` is in a list
``credito_share_feature_fn`` / ``credit_share``
               value-weighted share of listed asset classes (guarded division)
``related_party_share_feature_fn`` / ``related_party_share``
               value-weighted share of lines whose related-party flag is 'S'
``hhi_feature_fn`` / ``issuer_hhi``
               Herfindahl-Hirschman index of issuer weights (a table feature)

Every aggregate-style feature of a dataset lands in a single ``groupBy(keys).agg``, so
Spark does one partial (map-side) aggregation and one shuffle for all of them.  Table
features (issuer concentration, user table functions) are computed on their own
grain, adjusted, and then left-joined on the keys, so every group is kept whatever
the declaration order and a group missing from a table feature gets null there.

Callers extend the engine with a :class:`MethodRegistry`: ``aggregation`` builders
map a column to an aggregate ``Column``; ``row_operation`` builders map a column and
a value list to a per-row 0/1 (or numeric) ``Column`` that is summed per group;
``table`` functions map (DataFrame, keys, *args) to one row per group;
``python_aggregation`` builders return an opaque aggregate (a grouped-aggregate
``pandas_udf``), run in a grouped aggregate of their own; ``adjustment`` builders map
a finished feature ``Column`` to a new one.  Prefer Column builders: they stay inside
the JVM and share the single aggregate.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortrank.functions.adjust import FEATURE_ADJUSTMENTS, Adjustment, apply_adjustments
from cohortrank.functions.flags import CREDIT_CLASSES, equality_flag, membership_flag
from cohortrank.functions.numeric import num
from cohortrank.functions.shares import concentration_index, settled_total, weighted_share
from cohortrank.manifest import FeatureSpec

# Default column names of the holdings dataset; every method takes them as arguments.
VALUE_COL = "VL_MERC_POS_FINAL"
CLASS_COL = "TP_APLIC"
RELATED_COL = "EMISSOR_LIGADO"
ISSUER_COL = "CPF_CNPJ_EMISSOR"

METHOD_KINDS = ("aggregation", "row_operation", "table", "python_aggregation")


@dataclass(frozen=True)
class Method:
    kind: str
    build: Callable


def _agg_max(col: str) -> Column:
    return F.max(num(col))


def _agg_sum(col: str) -> Column:
    return F.coalesce(F.sum(num(col)), F.lit(0.0))


def _agg_nunique(col: str) -> Column:
    return F.count_distinct(F.col(col))


def _row_isin(col: str, values: Sequence[str]) -> Column:
    return membership_flag(col, values)


def _credit_share(values: Sequence[str] = CREDIT_CLASSES, class_col: str = CLASS_COL, value_col: str = VALUE_COL) -> Column:
    v = F.coalesce(num(value_col), F.lit(0.0))
    return weighted_share(settled_total(v * membership_flag(class_col, values)), settled_total(v))


def _related_share(flag_col: str = RELATED_COL, value_col: str = VALUE_COL, flag_value: str = "S") -> Column:
    v = F.coalesce(num(value_col), F.lit(0.0))
    return weighted_share(settled_total(v * equality_flag(flag_col, flag_value)), settled_total(v))


def issuer_positions(df: DataFrame, keys: Sequence[str], issuer_col: str = ISSUER_COL, value_col: str = VALUE_COL) -> DataFrame:
    """One row per group and non-null issuer: ``position`` = sum of num(value), missing as 0."""
    return (
        df.where(F.col(issuer_col).isNotNull())
        .groupBy(*keys, issuer_col)
        .agg(F.sum(F.coalesce(num(value_col), F.lit(0.0))).alias("position"))
    )


def issuer_concentration(
    df: DataFrame, keys: Sequence[str], issuer_col: str = ISSUER_COL, value_col: str = VALUE_COL, with_count: bool = False
) -> DataFrame:
    """keys + ``value`` = raw HHI (before adjustments) per group with at least one issuer row.

    ``with_count`` adds ``__issuers``, the number of distinct non-null issuers, which
    equals count(DISTINCT issuer) over the group's lines.
    """
    pos = issuer_positions(df, keys, issuer_col, value_col)
    extra = [F.count("*").alias("__issuers")] if with_count else []
    return pos.groupBy(*keys).agg(
        *extra, concentration_index(F.sum(F.col("position") * F.col("position")), settled_total(F.col("position"))).alias("value")
    )


def _kw(args: Sequence, names: Sequence[str]) -> dict:
    return {n: a for n, a in zip(names, args)}


BUILTIN_METHODS: dict[str, Method] = {
    "max": Method("aggregation", _agg_max),
    "sum": Method("aggregation", _agg_sum),
    "nunique": Method("aggregation", _agg_nunique),
    "isin": Method("row_operation", _row_isin),
    "credito_share_feature_fn": Method("aggregation", _credit_share),
    "credit_share": Method("aggregation", _credit_share),
    "related_party_share_feature_fn": Method("aggregation", _related_share),
    "related_party_share": Method("aggregation", _related_share),
    "hhi_feature_fn": Method("table", issuer_concentration),
    "issuer_hhi": Method("table", issuer_concentration),
}


@dataclass
class MethodRegistry:
    """Feature methods and adjustments known to the engine; extend with ``register_*``."""

    methods: dict[str, Method] = field(default_factory=lambda: dict(BUILTIN_METHODS))
    adjustments: dict[str, Adjustment] = field(default_factory=lambda: dict(FEATURE_ADJUSTMENTS))

    def register_aggregation(self, name: str, fn: Callable[..., Column]) -> "MethodRegistry":
        self.methods[name] = Method("aggregation", fn)
        return self

    def register_row_operation(self, name: str, fn: Callable[..., Column]) -> "MethodRegistry":
        self.methods[name] = Method("row_operation", fn)
        return self

    def register_python_aggregation(self, name: str, fn: Callable[..., Column]) -> "MethodRegistry":
        """An opaque aggregate, such as a grouped-aggregate ``pandas_udf``; it runs in its own grouped aggregate."""
        self.methods[name] = Method("python_aggregation", fn)
        return self

    def register_table(self, name: str, fn: Callable[..., DataFrame]) -> "MethodRegistry":
        self.methods[name] = Method("table", fn)
        return self

    def register_adjustment(self, name: str, fn: Adjustment) -> "MethodRegistry":
        self.adjustments[name] = fn
        return self

    def method(self, name: str) -> Method:
        m = self.methods.get(name)
        if m is None:
            raise ValueError(f"unknown feature method {name!r}; known: {sorted(self.methods)}")
        if m.kind not in METHOD_KINDS:
            raise ValueError(f"method {name!r} has unknown type {m.kind!r}; known: {METHOD_KINDS}")
        return m

    def check(self, specs: Sequence[FeatureSpec]) -> None:
        """Raise on an unknown method, method type or adjustment, or a repeated name."""
        seen = set()
        for spec in specs:
            if spec.name in seen:
                raise ValueError(f"feature {spec.name!r} is declared twice")
            seen.add(spec.name)
            self.method(spec.method)
            for adj in spec.adjustments:
                if adj not in self.adjustments:
                    raise ValueError(f"feature {spec.name!r}: unknown adjustment {adj!r}")


DEFAULT_REGISTRY = MethodRegistry()


def drop_null_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all non-null; a row with a null key belongs to no group."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def _aggregate_column(spec: FeatureSpec, method: Method) -> Column:
    args = list(spec.args)
    if method.kind == "aggregation":
        return method.build(*args)
    # row_operation: first argument is the column, the rest its parameters.
    row = method.build(*args)
    return F.coalesce(F.sum(row), F.lit(0)).cast("long")


def _issuer_column(spec: FeatureSpec, method: Method) -> str | None:
    """The issuer column of a built-in concentration feature, else None."""
    if method.build is issuer_concentration:
        return spec.args[0] if spec.args else ISSUER_COL
    return None


def feature_table(
    df: DataFrame,
    keys: Sequence[str],
    specs: Sequence[FeatureSpec],
    registry: MethodRegistry = DEFAULT_REGISTRY,
) -> DataFrame:
    """One row per group of ``keys`` with every declared feature, adjusted in listed order.

    A distinct count of the issuer column of a concentration feature is read from that
    feature's issuer-level aggregate instead of adding a second distinct count (and its
    row expansion) to the grouped aggregate.
    """
    keys = list(keys)
    registry.check(specs)
    # Filings of some datasets have no asset class or related-party column: no line counts as either.
    absent = [c for c in (CLASS_COL, RELATED_COL) if c not in df.columns]
    base = drop_null_keys(df.withColumns({c: F.lit(None).cast("string") for c in absent}), keys)
    shared_issuer = {
        _issuer_column(s, registry.method(s.method)): s
        for s in specs
        if registry.method(s.method).kind == "table" and _issuer_column(s, registry.method(s.method))
    }
    counted: dict[str, FeatureSpec] = {}
    for s in specs:
        if s.method == "nunique" and len(s.args) == 1 and s.args[0] in shared_issuer and registry.methods["nunique"] is BUILTIN_METHODS["nunique"]:
            counted.setdefault(s.args[0], s)
    counted_names = {s.name for s in counted.values()}
    agg_cols: list[Column] = []
    tables: list[DataFrame] = []
    late: dict[str, Column] = {}
    for spec in specs:
        method = registry.method(spec.method)
        if spec.name in counted_names:
            continue
        if method.kind == "python_aggregation":
            # Python aggregates cannot share an aggregate with JVM ones: group separately, join on the keys.
            t = base.groupBy(*keys).agg(method.build(*spec.args).alias("__value"))
            tables.append(t.select(*keys, apply_adjustments(F.col("__value"), spec.adjustments, registry.adjustments).alias(spec.name)))
        elif method.kind == "table":
            issuer = _issuer_column(spec, method)
            share_count = issuer in counted and counted[issuer].name not in late
            t = method.build(base, keys, *spec.args, with_count=True) if share_count else method.build(base, keys, *spec.args)
            value = "value" if share_count else [c for c in t.columns if c not in keys][-1]
            cols = [apply_adjustments(F.col(value), spec.adjustments, registry.adjustments).alias(spec.name)]
            if share_count:
                n = counted[issuer]
                cols.append(F.col("__issuers").alias(f"__n_{n.name}"))
                late[n.name] = apply_adjustments(
                    F.coalesce(F.col(f"__n_{n.name}"), F.lit(0)).cast("long"), n.adjustments, registry.adjustments
                )
            tables.append(t.select(*keys, *cols))
        else:
            col = _aggregate_column(spec, method)
            agg_cols.append(apply_adjustments(col, spec.adjustments, registry.adjustments).alias(spec.name))
    if agg_cols:
        out = base.groupBy(*keys).agg(*agg_cols)
    else:
        out = base.select(*keys).distinct()
    for t in tables:
        out = out.join(t, keys, "left")
    if late:
        out = out.withColumns(late)
    return out.select(*keys, *[s.name for s in specs])


def assemble_features(groups: DataFrame, keys: Sequence[str], tables: Sequence[DataFrame]) -> DataFrame:
    """Left-join per-feature tables onto the full set of groups; absent groups get null."""
    out = groups.select(*keys).distinct()
    for t in tables:
        out = out.join(t, list(keys), "left")
    return out


def combine_datasets(tables: Mapping[str, DataFrame], keys: Sequence[str]) -> DataFrame:
    """Full outer join of per-dataset feature tables on the keys.

    Datasets with no feature column are skipped; a feature name declared by two datasets,
    or no feature at all, is an error.
    """
    keys = list(keys)
    owner: dict[str, str] = {}
    kept = []
    for ds, t in tables.items():
        feats = [c for c in t.columns if c not in keys]
        if not feats:
            continue
        for f in feats:
            if f in owner:
                raise ValueError(f"feature {f!r} is declared by datasets {owner[f]!r} and {ds!r}")
            owner[f] = ds
        kept.append(t)
    if not kept:
        raise ValueError("no dataset declares a feature")
    out = kept[0]
    for t in kept[1:]:
        out = out.join(t, keys, "full")
    return out.select(*keys, *owner)


def issuer_weights(df: DataFrame, keys: Sequence[str], issuer_col: str = ISSUER_COL, value_col: str = VALUE_COL) -> DataFrame:
    """One row per group and issuer with its ``position`` and ``weight`` = position / group total.

    The group total comes from a grouped aggregate joined back (not a window), so a
    group holding a large share of all lines is still split across tasks.
    """
    keys = list(keys)
    pos = issuer_positions(drop_null_keys(df, keys), keys, issuer_col, value_col)
    totals = pos.groupBy(*keys).agg(settled_total(F.col("position")).alias("__total"))
    out = pos.join(totals, keys, "inner")
    return out.select(
        *keys,
        issuer_col,
        "position",
        F.when(F.col("__total") != 0, F.col("position") / F.col("__total")).alias("weight"),
    )


def largest_issuer_share(df: DataFrame, keys: Sequence[str], issuer_col: str = ISSUER_COL, value_col: str = VALUE_COL) -> DataFrame:
    """keys + ``top_issuer_share`` = largest issuer position / total of issuer positions."""
    pos = issuer_positions(df, keys, issuer_col, value_col)
    agg = pos.groupBy(*keys).agg(F.max("position").alias("__mx"), settled_total(F.col("position")).alias("__t"))
    return agg.select(*keys, F.when(F.col("__t") != 0, F.col("__mx") / F.col("__t")).alias("top_issuer_share"))
