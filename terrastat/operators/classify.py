"""Label classification: measure label -> ordered category.

Rules are data, not code. A :class:`Classifier` holds an ordered list of
rules; the first rule that matches a label gives its category. It compiles to
one ``CASE WHEN`` column (built-in string functions, inside code generation).
The same rules can be turned into a rules DataFrame and applied as a join on
the label dictionary (see :func:`classify_with_rules_table`), which is the
form for user-supplied rule tables.

Match modes:

* ``contains``: the lower-cased label contains one of the rule's needles;
* ``folded``: as ``contains`` on the folded label (accents removed, curly
  apostrophes straightened);
* ``exact``: the label equals ``prefix + needle`` exactly as delivered;
* ``strip_prefix``: the label contains ``prefix``; the category is the label
  with the first occurrence of ``prefix`` removed.

A guard (list of words, any of which must occur) can precede the rules.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from terrastat.functions.values import fold_label


@dataclass(frozen=True)
class Rule:
    category: str
    needles: tuple[str, ...]


@dataclass(frozen=True)
class Classifier:
    mode: str
    rules: tuple[Rule, ...] = ()
    guard: tuple[str, ...] = ()
    prefix: str = ""
    #: Category of labels that pass the guard but match no rule; without it they have none.
    default: str | None = None

    @staticmethod
    def of(mode: str, pairs, guard=(), prefix: str = "", default: str | None = None) -> "Classifier":
        """Build from ``[(category, needle_or_needles), ...]`` in priority order."""
        rules = tuple(
            Rule(cat, (needles,) if isinstance(needles, str) else tuple(needles))
            for cat, needles in pairs
        )
        return Classifier(mode, rules, tuple(guard), prefix, default)

    @property
    def categories(self) -> list[str] | None:
        """Categories in first-appearance order, or None when they come from the data."""
        if self.mode == "strip_prefix":
            return None
        seen: list[str] = []
        for r in self.rules:
            if r.category not in seen:
                seen.append(r.category)
        if self.default is not None and self.default not in seen:
            seen.append(self.default)
        return seen

    def exact_labels(self) -> list[str]:
        return [self.prefix + n for r in self.rules for n in r.needles]


def _any_contains(text: Column, needles) -> Column:
    return reduce(lambda a, b: a | b, [text.contains(n) for n in needles])


def category_column(clf: Classifier, label: Column | str = "tab_measure_label") -> Column:
    """Compile a classifier to one column; null when no rule matches."""
    lab = F.col(label) if isinstance(label, str) else label
    if clf.mode == "strip_prefix":
        pos = F.locate(clf.prefix, lab)
        stripped = F.overlay(lab, F.lit(""), pos, F.lit(len(clf.prefix)))
        return F.when(pos > 0, stripped)
    if clf.mode == "exact":
        text = lab
    elif clf.mode == "contains":
        text = F.lower(lab)
    elif clf.mode == "folded":
        text = fold_label(lab)
    else:
        raise ValueError(f"unknown match mode {clf.mode!r}")
    expr = None
    for rule in clf.rules:
        if clf.mode == "exact":
            cond = text.isin([clf.prefix + n for n in rule.needles])
        else:
            cond = _any_contains(text, rule.needles)
        expr = F.when(cond, F.lit(rule.category)) if expr is None else expr.when(
            cond, F.lit(rule.category)
        )
    if expr is None:
        return F.lit(clf.default).cast("string")
    if clf.default is not None:
        expr = expr.otherwise(F.lit(clf.default))
    if clf.guard:
        guard_text = text if clf.mode != "exact" else F.lower(lab)
        expr = F.when(_any_contains(guard_text, clf.guard), expr)
    return expr


def order_column(clf: Classifier, category: Column | str = "category") -> Column:
    """1-based position of the category in the classifier's list."""
    cats = clf.categories or []
    cat = F.col(category) if isinstance(category, str) else category
    return F.array_position(F.array(*[F.lit(c) for c in cats]), cat).cast("int")


def prefilter(clf: Classifier) -> Column | None:
    """A filter on the label that Parquet can evaluate, when the rules allow it.

    Exact rules become ``IN`` (pushed to the scan); prefix rules a substring
    test evaluated right after the scan.
    """
    if clf.default is not None:
        return None
    if clf.mode == "exact":
        return F.col("tab_measure_label").isin(clf.exact_labels())
    if clf.mode == "strip_prefix":
        return F.col("tab_measure_label").contains(clf.prefix)
    return None


# ---------------------------------------------------------------- rules table

RULES_SCHEMA = T.StructType(
    [
        T.StructField("report", T.StringType(), False),
        T.StructField("id_tab", T.StringType(), False),
        T.StructField("priority", T.IntegerType(), False),
        T.StructField("match", T.StringType(), False),
        T.StructField("guard", T.ArrayType(T.StringType()), True),
        T.StructField("needles", T.ArrayType(T.StringType()), False),
        T.StructField("category", T.StringType(), True),
        T.StructField("order", T.IntegerType(), True),
    ]
)


def rules_rows(report: str, id_tab: str, clf: Classifier) -> list[tuple]:
    """Rows of the rules table for one classifier.

    Exact rules store full labels as needles. A prefix rule stores the prefix
    as its needle and no category (the category is the stripped label).
    """
    cats = clf.categories
    rows = []
    if clf.mode == "strip_prefix":
        return [(report, id_tab, 1, "strip_prefix", list(clf.guard), [clf.prefix], None, None)]
    for i, r in enumerate(clf.rules, start=1):
        needles = [clf.prefix + n for n in r.needles] if clf.mode == "exact" else list(r.needles)
        rows.append(
            (report, id_tab, i, clf.mode, list(clf.guard), needles, r.category,
             cats.index(r.category) + 1)
        )
    if clf.default is not None:  # every label contains the empty text
        rows.append((report, id_tab, len(rows) + 1, "contains", list(clf.guard), [""], clf.default, cats.index(clf.default) + 1))
    return rows


def rules_table(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, RULES_SCHEMA)


def classify_with_rules_table(labels: DataFrame, rules: DataFrame) -> DataFrame:
    """Classify a label dictionary with a rules table.

    ``labels`` holds distinct (id_tab, tab_measure_label); ``rules`` follows
    :data:`RULES_SCHEMA`. Each label is tested against the rules of its
    table (an equi-join on ``id_tab``), and per (report, label) the rule with
    the smallest priority wins. The label dictionary is small next to the
    cells (labels per table, not rows), so the matching stays cheap; the
    result is joined back to cells on (id_tab, label).
    """
    lab = F.col("tab_measure_label")
    low = F.lower(lab)
    folded = fold_label(lab)
    text = (
        F.when(F.col("match") == "contains", low)
        .when(F.col("match") == "folded", folded)
        .otherwise(lab)
    )
    needle_hit = F.when(
        F.col("match") == "exact", F.array_contains(F.col("needles"), lab)
    ).otherwise(F.exists("needles", lambda n: text.contains(n)))
    guard_text = F.when(F.col("match") == "folded", folded).otherwise(low)
    guard_ok = (F.size(F.coalesce("guard", F.array())) == 0) | F.exists(
        "guard", lambda g: guard_text.contains(g)
    )
    prefix = F.element_at("needles", 1)
    pos = F.instr(lab, prefix)
    category = F.when(
        F.col("match") == "strip_prefix", F.overlay(lab, F.lit(""), pos, F.length(prefix))
    ).otherwise(F.col("category"))
    hits = (
        labels.join(rules, "id_tab")
        .where(guard_ok & needle_hit)
        .select(
            "report",
            "id_tab",
            "tab_measure_label",
            "priority",
            category.alias("category"),
            F.col("order").alias("ord"),
        )
    )
    return hits.groupBy("report", "id_tab", "tab_measure_label").agg(
        F.min_by(F.struct("category", "ord"), "priority").alias("w")
    ).select("report", "id_tab", "tab_measure_label", "w.category", "w.ord")

