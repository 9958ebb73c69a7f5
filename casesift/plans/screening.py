"""Jobs that explore which features separate the two classes."""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from casesift.functions.cells import binary_label
from casesift.operators.contingency import run_independence_tests
from casesift.operators.corrections import (
    FDR_METHODS,
    FWER_METHODS,
    REPORTED_METHODS,
    adjust_p_values,
    significance_flag,
)
from casesift.operators.correlation import build_masked_matrix, pearson, spearman
from casesift.operators.encoding import Input, build_input_vector
from casesift.operators.frames import create_local_df
from casesift.operators.imputation import impute_value_counts
from casesift.operators.kendall import kendall
from casesift.operators.profiles import (
    DEFAULT_BINS,
    compute_class_histograms,
    compute_class_shares,
    crosstab,
    compute_histogram,
    one_sided_levels,
)
from casesift.operators.significance import screen, screen_table, build_screening_report
from casesift.operators.tally import count_column_values
from casesift.plans.inputs import (
    Design,
    load_accepted_exams,
    count_cell_values,
    count_cleaned_values,
    build_exam_design,
)
from casesift.plans.preparation import ingest_case_files
from casesift.roles import EXAM_LAYOUT, CaseLayout, ColumnRoles
from casesift.sources.catalog import resolve_table_path, load
from casesift.sources.paths import require_path
from casesift.sources.scratch import materialize
from casesift.sources.tables import resolve_output_dir, write_table

_log = logging.getLogger(__name__)

CORRELATION_METHODS = {"kendall": kendall, "pearson": pearson, "spearman": spearman}

# For Kendall's tau, features with at most this many distinct values get one bin per value.
_MAX_KNOWN_LEVELS = 1_500

ORDER_LINE_ROLES = ColumnRoles(
    label="l_returnflag",
    quantitative=("l_quantity", "l_extendedprice", "l_discount", "l_tax"),
    categorical=("l_linestatus", "l_linenumber"),
)


def _get_known_levels(
    design: Design, columns: Sequence[Input]
) -> dict[int, list[float]]:
    """Return the distinct values of the label, indicators and low-cardinality features, keyed by vector position."""
    quantitative_features = [
        input_spec.feature for input_spec in design.inputs if input_spec.level is None
    ]
    values_df = design.counts.where(
        F.col("feature").isin(quantitative_features) & F.col("value").isNotNull()
    )
    value_rank = F.row_number().over(Window.partitionBy("feature").orderBy("value"))
    lowest_values = {feature: [] for feature in quantitative_features}
    for row in (
        values_df.withColumn("place", value_rank)
        .where(F.col("place") <= _MAX_KNOWN_LEVELS + 1)
        .collect()
    ):
        lowest_values[row.feature].append(row.value)
    levels = {
        position: lowest_values.get(input_spec.feature, [0.0, 1.0])
        for position, input_spec in enumerate(columns)
    }
    return {
        position: values
        for position, values in levels.items()
        if len(values) <= _MAX_KNOWN_LEVELS
    }


def _compute_correlation_matrix(design: Design, method: str) -> DataFrame:
    columns = [Input(design.label), *design.inputs]
    vectors_df = design.cleaned.withColumn("features", build_input_vector(columns))
    method_kwargs = (
        {"levels": _get_known_levels(design, columns)} if method == "kendall" else {}
    )
    return build_masked_matrix(
        CORRELATION_METHODS[method](vectors_df, len(columns), **method_kwargs), columns
    )


def _rename_value_to_level(df: DataFrame) -> DataFrame:
    """Rename ``value`` to ``level`` and drop ``text``, since exam categories are numeric codes."""
    return df.withColumnRenamed("value", "level").drop("text")


def screen_features(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test each feature of the cleaned exams against the label, with Bonferroni correction. Writes ``report``."""
    report_df = build_screening_report(
        count_cleaned_values(spark, data_dir),
        EXAM_LAYOUT.roles,
        load(spark, data_dir, "feature_notes"),
    )
    return write_table(
        report_df, f"{resolve_output_dir(spark, output, 'screen_features')}/report"
    )


def screen_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen features separately for each site to show where a finding holds. Results are not rounded."""
    return screen(
        count_cleaned_values(spark, data_dir, ["site_id"]),
        EXAM_LAYOUT.roles,
        ["site_id"],
    )


def screen_any_table(
    spark: SparkSession,
    path: str,
    label: str,
    quantitative: Sequence[str] = (),
    categorical: Sequence[str] = (),
    positive: str = "",
) -> DataFrame:
    """Deduplicate any Parquet table and screen its features. For a string label, ``positive`` names class 1."""
    require_path(spark, path, "table")
    return screen_table(
        spark.read.parquet(path).distinct(),
        ColumnRoles(label, quantitative, categorical),
        positive or None,
    )


def screen_labelled_table(
    spark: SparkSession, data_dir: str, roles: ColumnRoles = ORDER_LINE_ROLES
) -> DataFrame:
    """Screen ``lineitem``, a table with string categories and no primary key, for features associated with returns."""
    path = resolve_table_path(spark, data_dir, "lineitem")
    return screen_any_table(
        spark, path, roles.label, roles.quantitative, roles.categorical, positive="R"
    )


def screen_categories(
    spark: SparkSession, path: str, label: str, features: Sequence[str] = ()
) -> DataFrame:
    """Test categorical features of a Parquet table's distinct rows against a label with any number of classes."""
    require_path(spark, path, "table")
    return run_independence_tests(
        spark.read.parquet(path).distinct(), ColumnRoles(label, categorical=features)
    )


def screen_text_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test whether an order line's status, line number and supplier are associated with its return flag."""
    features = ("l_linestatus", "l_linenumber", "l_suppkey")
    return screen_categories(
        spark, resolve_table_path(spark, data_dir, "lineitem"), "l_returnflag", features
    )


def kendall_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kendall tau-b matrix of the label and all encoded inputs, masking redundant cells for a heatmap."""
    return _compute_correlation_matrix(
        build_exam_design(spark, data_dir, keep=()), "kendall"
    ).withColumnRenamed("corr", "tau")


def exam_correlations(
    spark: SparkSession, data_dir: str, method: str = "spearman"
) -> DataFrame:
    """Compute a correlation matrix like ``kendall_matrix`` using ``method``: 'pearson', 'spearman' or 'kendall'."""
    if method not in CORRELATION_METHODS:
        raise ValueError(
            f"The method must be one of {', '.join(CORRELATION_METHODS)}, not {method}"
        )
    return _compute_correlation_matrix(build_exam_design(spark, data_dir), method)


def feature_histogram(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a density histogram of each quantitative feature, pooling both classes."""
    counts_df = count_cleaned_values(spark, data_dir).where(
        F.col("feature").isin(*EXAM_LAYOUT.roles.quantitative)
    )
    return compute_histogram(counts_df, ["feature"], bins, weight="n")


def histogram_by_class(
    spark: SparkSession, data_dir: str, bins: int = DEFAULT_BINS
) -> DataFrame:
    """Compute a density histogram of each quantitative feature per class."""
    return compute_class_histograms(
        count_cleaned_values(spark, data_dir),
        EXAM_LAYOUT.roles.quantitative,
        EXAM_LAYOUT.roles.label,
        bins,
    )


def class_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the relative frequency of each categorical feature's levels within each class."""
    return _rename_value_to_level(
        compute_class_shares(
            count_cleaned_values(spark, data_dir),
            EXAM_LAYOUT.roles.categorical,
            EXAM_LAYOUT.roles.label,
        )
    )


def crosstab_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate each categorical feature by class, with marginal totals. Missing values are not imputed."""
    exams_df = load_accepted_exams(
        spark, data_dir, cells=[*EXAM_LAYOUT.roles.categorical, EXAM_LAYOUT.outcome]
    )
    counts_df = count_column_values(
        exams_df, EXAM_LAYOUT.roles.categorical, binary_label(EXAM_LAYOUT.outcome)
    )
    return _rename_value_to_level(crosstab(counts_df, margins=True))


def level_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find levels that occur in only one class within a site, which would cause perfect separation."""
    counts_df = count_cleaned_values(spark, data_dir, ["site_id"])
    return _rename_value_to_level(
        one_sided_levels(counts_df, EXAM_LAYOUT.roles.categorical, ["site_id"])
    )


def _create_descriptions_df(
    spark: SparkSession, given: DataFrame | None, layout: CaseLayout
) -> DataFrame:
    if given is not None:
        return given.select("feature", "description")
    description_rows = [
        (feature, layout.descriptions.get(feature)) for feature in layout.features
    ]
    return create_local_df(
        spark, description_rows, "feature string, description string"
    )


def screen_by_correction(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    methods: Sequence[str] = tuple(REPORTED_METHODS),
    notes: DataFrame | None = None,
    layout: CaseLayout = EXAM_LAYOUT,
) -> DataFrame:
    """Screen headerless CSV files under each multiple-testing correction to show which findings depend on the method.

    All features form one test family, including those that ``notes`` omits from the report. Results are not
    rounded. Writes ``quarantine`` and one table per method under ``reports``, with the rank tests first.
    """
    if not methods or not set(methods) <= REPORTED_METHODS.keys():
        raise ValueError(
            f"Choose one or more of the methods {', '.join(REPORTED_METHODS)}, not {list(methods)}"
        )
    output = resolve_output_dir(spark, output, "screen_by_correction")
    report_names = {REPORTED_METHODS[name]: name for name in methods}
    counts_df = impute_value_counts(
        count_cell_values(
            ingest_case_files(spark, path, output, layout), layout=layout
        ),
        (),
        layout.outcome,
    )
    tests_df = materialize(
        screen(counts_df, layout.roles).select("feature", "test", "statistic", "p")
    )
    p_by_method = F.map_from_arrays(
        F.lit(list(report_names.values())),
        F.array(*[f"p_{method}" for method in report_names]),
    )
    adjusted_df = adjust_p_values(tests_df, [], "feature", list(report_names)).join(
        _create_descriptions_df(spark, notes, layout), "feature"
    )
    report_df = materialize(
        adjusted_df.select("*", F.explode(p_by_method).alias("method", "p_adjusted"))
        .select(
            "method", "feature", "description", "test", "statistic", "p", "p_adjusted"
        )
        .withColumn("significant", significance_flag(F.col("p_adjusted")))
    )
    for name in report_names.values():
        method_report_df = (
            report_df.where(F.col("method") == name)
            .coalesce(1)
            .sortWithinPartitions("test", "feature")
        )
        write_table(method_report_df, f"{output}/reports/{name}")
    return report_df


def explore_case_files(
    spark: SparkSession,
    path: str,
    output: str | None = None,
    notes: DataFrame | None = None,
    layout: CaseLayout = EXAM_LAYOUT,
) -> DataFrame:
    """Run the full exploratory analysis on headerless CSV files and return the report metrics in long format.

    Writes ``screen_features``, ``kendall_matrix``, ``histogram_by_class`` and ``class_frequencies`` in full,
    as well as ``one_sided_levels`` and ``quarantine``. ``notes`` maps each ``feature`` to a ``description``,
    overriding the layout's descriptions.
    """
    output, roles = (
        resolve_output_dir(spark, output, "explore_case_files"),
        layout.roles,
    )
    accepted_df = ingest_case_files(spark, path, output, layout)
    raw_counts_df = count_cell_values(accepted_df, layout=layout)
    design = Design.learn(accepted_df, raw_counts_df, layout)
    counts_df = materialize(impute_value_counts(raw_counts_df, outcome=layout.outcome))

    single_class_df = write_table(
        _rename_value_to_level(one_sided_levels(counts_df, roles.categorical)),
        f"{output}/one_sided_levels",
    )
    if n_single_class := single_class_df.count():
        _log.warning(
            "%d level(s) occur in one class only; see %s/one_sided_levels",
            n_single_class,
            output,
        )

    reports = {
        "screen_features": build_screening_report(
            counts_df, roles, _create_descriptions_df(spark, notes, layout)
        ),
        "kendall_matrix": _compute_correlation_matrix(
            design, "kendall"
        ).withColumnRenamed("corr", "tau"),
        "histogram_by_class": compute_class_histograms(
            counts_df, roles.quantitative, roles.label
        ),
        "class_frequencies": _rename_value_to_level(
            compute_class_shares(counts_df, roles.categorical, roles.label)
        ),
    }
    tests_df, matrix_df, histograms_df, shares_df = (
        write_table(report_df, f"{output}/{name}")
        for name, report_df in reports.items()
    )
    metric_dfs = [
        tests_df.unpivot("feature", ["statistic", "p", "p_bon"], "item", "value"),
        matrix_df.where("NOT masked").selectExpr(
            "row_name AS feature", "col_name AS item", "tau AS value"
        ),
        histograms_df.selectExpr(
            "feature", roles.label, "double(bin) AS slot", "density AS value"
        ),
        shares_df.selectExpr("feature", roles.label, "level AS slot", "share AS value"),
    ]
    tagged_dfs = [
        df.withColumn("report", F.lit(name))
        for name, df in zip(reports, metric_dfs, strict=True)
    ]
    combined_df = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_dfs,
    )
    return combined_df.select("report", "feature", "item", roles.label, "slot", "value")


def _adjust_study_p_values(
    spark: SparkSession, data_dir: str, methods: Sequence[str]
) -> DataFrame:
    keys = ["study_id", "feature"]
    tests_df = (
        load(spark, data_dir, "marker_tests").select(*keys, "p").dropDuplicates(keys)
    )
    adjusted_df = adjust_p_values(tests_df, ["study_id"], "feature", methods)
    return adjusted_df.select(
        "study_id", "feature", "m", "p", *[f"p_{method}" for method in methods]
    )


def adjust_p_familywise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each study's p-values with the Bonferroni, Sidak, Holm, Holm-Sidak and Hochberg corrections."""
    return _adjust_study_p_values(spark, data_dir, FWER_METHODS)


def _flag_significant(adjusted_df: DataFrame, p_col: str) -> DataFrame:
    """Flag significant p-values, rounding first so floating-point error cannot push an exact 0.05 below the threshold."""
    return adjusted_df.withColumn("significant", significance_flag(F.bround(p_col, 12)))


def adjust_p_fdr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each study's p-values with Benjamini-Hochberg (BH) and Benjamini-Yekutieli, and flag BH discoveries."""
    return _flag_significant(
        _adjust_study_p_values(spark, data_dir, FDR_METHODS), "p_bh"
    )


def adjust_p_hommel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust each study's p-values with Hommel's closed testing procedure and flag significant results."""
    return _flag_significant(
        _adjust_study_p_values(spark, data_dir, ["hommel"]), "p_hommel"
    )


JOBS = (
    screen_features,
    screen_by_site,
    screen_any_table,
    screen_labelled_table,
    screen_categories,
    screen_text_label,
    kendall_matrix,
    exam_correlations,
    feature_histogram,
    histogram_by_class,
    class_frequencies,
    crosstab_margins,
    level_mismatch,
    adjust_p_familywise,
    adjust_p_fdr,
    adjust_p_hommel,
    screen_by_correction,
    explore_case_files,
)
