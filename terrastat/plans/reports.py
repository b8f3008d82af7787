"""Registry of category-share reports, computed for every territory at once.

Each report reads the current cells of one source table, classifies labels
with its rules, sums values per category and shows each category's share of
the territory-year total. A single territory is a filter on the result.

The rule lists below are the published category definitions of the
dashboards: label fragments (or exact labels) and the category names they map
to, in priority order. Where ``ord`` is part of a report, it is the 1-based
position of the category in that list.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from terrastat.operators.cells import has_full_key, values_of
from terrastat.operators.classify import (
    Classifier,
    category_column,
    classify_with_rules_table,
    order_column,
    prefilter,
    rules_rows,
    rules_table,
)
from terrastat.operators.shares import GROUP, shares_known, shares_open
from terrastat.session import checkpoint_dir


@dataclass(frozen=True)
class ShareReport:
    name: str
    id_tab: str
    classifier: Classifier
    with_ord: bool = False
    with_share: bool = True


C = Classifier.of

# Star levels shared by hotels and campings.
STARS = [
    ("1 étoile", "1 étoile"),
    ("2 étoiles", "2 étoiles"),
    ("3 étoiles", "3 étoiles"),
    ("4 étoiles", "4 étoiles"),
    ("5 étoiles", "5 étoiles"),
    ("Non classé", "non classé"),
]

# The nine sectors of the business registers (legal units and establishments).
SECTORS = [
    "Industrie manufacturière, industries extractives et autres",
    "Activités immobilières",
    "Activités spécialisées, scientifiques et techniques et activités de services "
    "administratifs et de soutien",
    "Construction",
    "Information et communication",
    "Administration publique, enseignement, santé humaine et action sociale",
    "Commerce de gros et de détail, transports, hébergement et restauration",
    "Activités financières et d'assurance",
    "Autres activités de services",
]

REPORTS: dict[str, ShareReport] = {
    r.name: r
    for r in [
        ShareReport(
            "family_composition",
            "FAM_T3",
            C(
                "contains",
                [
                    ("Hommes seuls avec enfant(s)", "père seul"),
                    ("Femmes seules avec enfant(s)", "mère seule"),
                    ("Couple sans enfant(s)", "couple sans enfant"),
                    ("Couple avec enfant(s)", "couple avec enfant"),
                ],
            ),
        ),
        ShareReport(
            "families_by_children",
            "FAM_T4",
            C(
                "contains",
                [
                    ("Aucun enfant", "aucun enfant"),
                    ("1 enfant", "1 enfant"),
                    ("2 enfants", "2 enfants"),
                    ("3 enfants", "3 enfants"),
                    ("4 enfants ou plus", ["4 enfants", "plus"]),
                ],
            ),
            with_ord=True,
        ),
        ShareReport(
            "residence_one_year_before",
            "POP_T4",
            C(
                "contains",
                [
                    ("Dans le même logement", "dans le même logement"),
                    (
                        "Dans un autre logement de la même commune",
                        "autre logement dans la même commune",
                    ),
                    (
                        "Dans une autre commune",
                        ["autre commune", "hors de la région", "autre département",
                         "hors métropole"],
                    ),
                ],
                guard=["1 an ou plus"],
            ),
        ),
        ShareReport(
            "hotels_by_stars",
            "TOU_T1",
            C("contains", STARS, guard=["hôtels", "hébergement"]),
            with_ord=True,
        ),
        ShareReport(
            "campings_by_stars",
            "TOU_T2",
            C("contains", STARS, guard=["camping", "terrains"]),
            with_ord=True,
        ),
        ShareReport(
            "collective_lodging",
            "TOU_T3",
            C(
                "contains",
                [
                    ("Résidence de tourisme et hébergements assimilés", "résidences de tourisme"),
                    ("Auberges de jeunesse et centres sportifs", "auberges de jeunesse"),
                    ("Villages vacances et maisons familiales", "villages vacances"),
                ],
            ),
            with_share=False,
        ),
        ShareReport(
            "schools_short",
            "EQUIP_T3",
            C(
                "contains",
                [
                    ("Collège", "collège"),
                    ("École", ["maternelle", "primaire", "élémentaire"]),
                    ("Lycée", ["général", "technologique", "professionnel", "agricole"]),
                ],
            ),
        ),
        ShareReport(
            "schools_culture",
            "EQUIP_T3",
            C(
                "contains",
                [
                    ("Bibliothèque", "bibliothèque"),
                    ("Collège", "collège"),
                    ("École", ["maternelle", "primaire", "élémentaire"]),
                    (
                        "Lycée d'enseignement général et/ou technologique",
                        ["général", "technologique"],
                    ),
                    (
                        "Lycée d'enseignement professionnel ou agricole",
                        ["professionnel", "agricole"],
                    ),
                ],
            ),
        ),
        ShareReport(
            "dwellings_by_rooms",
            "LOG_T3",
            C(
                "exact",
                [(s, s) for s in ["1 pièce", "2 pièces", "3 pièces", "4 pièces",
                                  "5 pièces ou plus"]],
                prefix="Logements – Résidences principales x ",
            ),
            with_ord=True,
        ),
        ShareReport(
            "occupancy_index",
            "LOG_T4bis",
            C(
                "exact",
                [
                    (s, s)
                    for s in [
                        "Sous-occupation très accentuée",
                        "Sous-occupation accentuée",
                        "Sous-occupation modérée",
                        "Occupation dans la norme",
                        "Suroccupation modérée",
                        "Suroccupation accentuée",
                    ]
                ],
                prefix="Logements – ",
            ),
            with_ord=True,
        ),
        ShareReport(
            "dwellings_by_period",
            "LOG_T5",
            C(
                "exact",
                [
                    ("Avant 1919", "Avant 1919"),
                    ("De 1919 à 1945", "De 1919 à 1945"),
                    ("De 1946 à 1970", "De 1946 à 1970"),
                    ("De 1971 à 1990", "De 1971 à 1990"),
                    ("De 1991 à 2005", "De 1991 à 2005"),
                    ("De 2006 à 2020", "De 2006 à AAAA"),
                ],
                prefix="Logements – Résidences principales x ",
            ),
            with_ord=True,
        ),
        ShareReport(
            "dwelling_type",
            "LOG_T2",
            C(
                "exact",
                [
                    ("Maisons", "Maison"),
                    ("Appartements", "Appartement"),
                    ("Autres", "Autres logements de métropole"),
                ],
                prefix="Logements – ",
            ),
        ),
        ShareReport(
            "shops_by_type",
            "EQUIP_T1",
            C(
                "exact",
                [
                    ("Station-service", "Station-service"),
                    (
                        "Station de recharge de véhicules électriques",
                        "Station de recharge de véhicules électriques",
                    ),
                    ("Boulangerie-pâtisserie", "Boulangerie-pâtisserie"),
                    ("Epicerie, Supérette", ["Supérette", "Épicerie"]),
                    (
                        "Grande Surface",
                        ["Hypermarché et grand magasin", "Supermarché et magasin multi-commerce"],
                    ),
                    ("Coiffure", "Coiffure"),
                ],
                prefix="Nombre d'équipements – ",
            ),
        ),
        ShareReport(
            "health_professions",
            "EQUIP_T2",
            C(
                "exact",
                [
                    (s, s)
                    for s in [
                        "Infirmier",
                        "Psychologue",
                        "Médecin généraliste",
                        "Chirurgien dentiste",
                        "Masseur kinésithérapeute",
                        "Pharmacie",
                    ]
                ],
                prefix="Nombre d'équipements – ",
            ),
        ),
        ShareReport(
            "socio_professional_groups",
            "POP_T5",
            C(
                "exact",
                [
                    (s, s)
                    for s in [
                        "Agriculteurs",
                        "Artisans, commerçants et chefs d’entreprise",
                        "Cadres et professions intellectuelles supérieures",
                        "Professions intermédiaires",
                        "Employés",
                        "Ouvriers",
                        "Retraités",
                        "Etudiants ou élèves",
                    ]
                ],
                prefix="Population – 15 ans ou plus x ",
            ),
        ),
        ShareReport(
            "legal_units_by_sector",
            "DEN_T3",
            C("exact", [(s, s) for s in SECTORS], prefix="Nombre d'unités légales – "),
            with_ord=True,
        ),
        ShareReport(
            "establishments_by_sector",
            "DEN_T4",
            C("exact", [(s, s) for s in SECTORS], prefix="Établissements – "),
            with_ord=True,
        ),
        ShareReport(
            "creations_by_sector",
            "DEN_T2",
            Classifier("strip_prefix", prefix="Nombre de nouveaux établissements enregistrés – "),
        ),
    ]
}

# Legal forms of new legal units; 'Ensemble' is the total beside its parts.
LEGAL_FORMS = C(
    "contains",
    [
        ("Société par actions simplifiée", "société par actions simplifiée"),
        ("Société à responsabilité limitée", "société à responsabilité limitée"),
        ("Entrepreneur individuel", "entrepreneur individuel"),
        ("Ensemble", "ensemble"),
        ("Autres sociétés", "autres sociétés"),
    ],
)

# Socio-professional groups of the employment table (matched on folded labels)
# and the activity status read from the same label.
EMPLOYMENT_GROUPS = C(
    "folded",
    [
        ("Agriculteurs", "agriculteurs"),
        ("Artisans, commerçants et chefs d’entreprise", "artisans"),
        ("Cadres et professions intellectuelles supérieures", "cadres et professions"),
        ("Professions intermédiaires", "professions intermediaires"),
        ("Employés", "employes"),
        ("Ouvriers", "ouvriers"),
    ],
)
EMPLOYMENT_STATUS = C("folded", [("Occupé", ("actif occupe", "actifs occupes")), ("Total", "actif")])


def classified_cells(cells: DataFrame, report: ShareReport) -> DataFrame:
    """Cells of the report's table with their category; unmatched cells dropped."""
    return cells.select(
        *GROUP, category_column(report.classifier).alias("category"), "obs_value"
    ).where(F.col("category").isNotNull())


def share_report(raw: DataFrame, report: ShareReport) -> DataFrame:
    """Run one registered report over delivered rows, for all territories."""
    pre = prefilter(report.classifier)
    src = raw if pre is None else raw.where(pre)
    cells = values_of(src, report.id_tab)
    classified = classified_cells(cells, report)
    cats = report.classifier.categories
    out = shares_known(classified, cats) if cats is not None else shares_open(classified)
    cols = [*GROUP, "category"]
    if report.with_ord:
        cols.append("ord")
    cols += ["total_groupe", "total"]
    if report.with_share:
        cols.append("part_groupe")
    return out.select(*cols)


def run_report(spark: SparkSession, raw: DataFrame, name: str) -> DataFrame:
    return share_report(raw, REPORTS[name])


# --------------------------------------------------------------- tourism page

TOURISM_TABLES = [
    ("TOU_T1", "hotels_by_stars"),
    ("TOU_T2", "campings_by_stars"),
    ("TOU_T3", "collective_lodging"),
]


def tourism_page(raw: DataFrame) -> DataFrame:
    """Hotels, campings and other lodging of every territory in one job.

    One scan with ``id_tab IN (...)``, one per-cell choice, and one
    aggregation keyed by (table, territory, year): each table's classifier is
    a branch of a single category column, so the three tables share every
    shuffle. Shares and ``ord`` are null for the lodging table, which has
    neither.
    """
    cells = values_of(raw, *[t for t, _ in TOURISM_TABLES])
    category = None
    categories: list[str] = []
    for id_tab, name in TOURISM_TABLES:
        clf = REPORTS[name].classifier
        is_tab = F.col("id_tab") == id_tab
        branch = category_column(clf)
        category = F.when(is_tab, branch) if category is None else category.when(is_tab, branch)
        categories += [c for c in clf.categories if c not in categories]
    classified = cells.select(
        "id_tab", *GROUP, category.alias("category"), "obs_value"
    ).where(F.col("category").isNotNull())
    out = shares_known(classified, categories, group=["id_tab", *GROUP])
    ord_col = None
    share_col = None
    for id_tab, name in TOURISM_TABLES:
        rep = REPORTS[name]
        is_tab = F.col("id_tab") == id_tab
        o = order_column(rep.classifier) if rep.with_ord else F.lit(None).cast("int")
        p = F.col("part_groupe") if rep.with_share else F.lit(None).cast("double")
        ord_col = F.when(is_tab, o) if ord_col is None else ord_col.when(is_tab, o)
        share_col = F.when(is_tab, p) if share_col is None else share_col.when(is_tab, p)
    return out.select(
        "id_tab",
        *GROUP,
        "category",
        ord_col.alias("ord"),
        "total_groupe",
        "total",
        share_col.alias("part_groupe"),
    )


# ----------------------------------------------------------- rules as a table

UNMATCHED_REPORTS = [
    "family_composition",
    "families_by_children",
    "residence_one_year_before",
    "hotels_by_stars",
    "campings_by_stars",
    "collective_lodging",
    "schools_short",
    "schools_culture",
    "creations_by_legal_form",
    "employment_by_group",
    "dwellings_by_rooms",
    "occupancy_index",
    "dwellings_by_period",
    "dwelling_type",
    "shops_by_type",
    "health_professions",
    "socio_professional_groups",
    "legal_units_by_sector",
    "establishments_by_sector",
]


def registry_rules(spark: SparkSession) -> DataFrame:
    """All built-in report rules as one rules table (report, id_tab, priority, ...).

    The employment report, whose category needs two axes, registers its group axis
    for labels that name an activity status.
    """
    rows: list[tuple] = []
    for r in REPORTS.values():
        rows += rules_rows(r.name, r.id_tab, r.classifier)
    rows += rules_rows("creations_by_legal_form", "DEN_G1", LEGAL_FORMS)
    rows += rules_rows("employment_by_group", "EMP_T3", replace(EMPLOYMENT_GROUPS, guard=("actif",)))
    return rules_table(spark, rows)


def share_rules(spark: SparkSession) -> DataFrame:
    """The built-in rules for categories that add up to their total.

    Labels that repeat what others count get no category, which drops them: the
    total beside the legal forms, and the employed, whom the active people of the same
    group include.
    """
    total = (F.col("report") == "creations_by_legal_form") & F.col("category").eqNullSafe("Ensemble")
    employed = ("employment_by_group", "EMP_T3", 0, "folded", [], list(EMPLOYMENT_STATUS.rules[0].needles), None, None)
    rules = registry_rules(spark).withColumn("category", F.when(~total, F.col("category")))
    return rules.unionByName(rules_table(spark, [employed]))


def label_dictionary(raw: DataFrame) -> DataFrame:
    """Distinct (id_tab, label) with their row counts."""
    return raw.groupBy("id_tab", "tab_measure_label").agg(F.count(F.lit(1)).alias("n_rows"))


def unmatched_labels(spark: SparkSession, raw: DataFrame) -> DataFrame:
    """Labels of each report's table that its rules drop, with their row counts.

    Classification runs on the label dictionary (distinct labels per table),
    not on every row. For the employment report a label is kept only when
    both its group and its activity status are found.
    """
    rules = registry_rules(spark)
    wanted = (
        rules.select("report", "id_tab").distinct().where(F.col("report").isin(UNMATCHED_REPORTS))
    )
    labels = label_dictionary(raw.where(F.col("id_tab").isin(
        [REPORTS[n].id_tab for n in UNMATCHED_REPORTS if n in REPORTS] + ["DEN_G1", "EMP_T3"]
    )))
    matched = classify_with_rules_table(labels.select("id_tab", "tab_measure_label"), rules)
    status = category_column(EMPLOYMENT_STATUS)
    matched = matched.where(
        (F.col("report") != "employment_by_group") | status.isNotNull()
    ).where(F.col("category").isNotNull())
    candidates = wanted.join(labels, "id_tab")
    return candidates.join(
        matched.select("report", "id_tab", "tab_measure_label"),
        ["report", "id_tab", "tab_measure_label"],
        "left_anti",
    ).select("report", "tab_measure_label", "n_rows")


# Most table ids a rules table may name for them to become a scan filter; the
# source-table catalogue is far smaller.
MAX_FILTER_TABLES = 10_000


def _rows_of_tables(raw: DataFrame, tables: DataFrame) -> DataFrame:
    """Rows of ``raw`` whose table is listed in ``tables`` (one ``id_tab`` column).

    The ids are few (bounded by the source-table catalogue), so they are read
    to the driver and applied as an ``IN`` filter that reaches the Parquet scan:
    no shuffle of the indicator rows by a table id, a key with few values and
    very unequal row counts. A list longer than ``MAX_FILTER_TABLES`` falls
    back to a semi join.
    """
    ids = [r[0] for r in tables.limit(MAX_FILTER_TABLES + 1).collect()]
    if len(ids) > MAX_FILTER_TABLES:
        return raw.join(tables, "id_tab", "left_semi").select(*raw.columns)
    return raw.where(F.col("id_tab").isin([i for i in ids if i is not None]))


# Most (report, table, label) rows the category map may have to be broadcast to
# every task; the label dictionary of the published tables is far smaller.
MAX_BROADCAST_CLASSES = 200_000


def _bounded_broadcast(classes: DataFrame) -> DataFrame:
    """The category map, broadcast when its counted size is within the bound.

    The map is checkpointed (in the shared checkpoint folder) and counted, so
    the broadcast rests on a measured row count, not on the planner's
    estimate; above the bound the join is left to the planner (sort-merge
    with adaptive skew handling) rather than shuffling the cells by label on
    a guess.
    """
    checkpoint_dir(classes.sparkSession)
    classes = classes.checkpoint()
    return F.broadcast(classes) if classes.count() <= MAX_BROADCAST_CLASSES else classes


def classify_by_rules(raw: DataFrame, rules: DataFrame) -> DataFrame:
    """Share reports driven by a user-supplied rules table.

    The rules classify the label dictionary of the tables they name; the
    (id_tab, label) -> category map is joined to the current cells, and sums
    and shares follow per report, territory, year and category.
    """
    src = _rows_of_tables(raw, rules.select("id_tab").distinct())
    cells = values_of(src)
    # Every row with a full key is the current row of its cell or a revision of
    # one, so the labels of the current cells are the distinct labels of those
    # rows: a map-side distinct, without a second per-cell choice.
    labels = src.where(has_full_key(src)).select("id_tab", "tab_measure_label").distinct()
    classes = classify_with_rules_table(labels, rules).where(F.col("category").isNotNull())
    joined = cells.join(_bounded_broadcast(classes), ["id_tab", "tab_measure_label"])
    group = ["report", *GROUP]
    sums = joined.groupBy(*group, "category").agg(
        F.coalesce(F.sum("obs_value"), F.lit(0.0)).alias("total_groupe"),
        F.min("ord").alias("ord"),
    )
    total = F.sum("total_groupe").over(Window.partitionBy(*group))
    return sums.select(*group, "category", "ord", "total_groupe", total.alias("total")).withColumn(
        "part_groupe",
        F.when(F.col("total") != 0, 100.0 * F.col("total_groupe") / F.col("total")).otherwise(0.0),
    )
