"""Jobs that explain a saved model and export it for use in other systems."""

from pyspark.sql import SparkSession

from wattsleuth.jobs.results import JobResult, write_report
from wattsleuth.models import explain, store
from wattsleuth.sources import exports, scratch
from wattsleuth.sources.publishing import METADATA_DIR, publishing

MAX_REPORTED_FEATURES = 10_000


def explain_model(
    spark: SparkSession,
    model_path: str,
    output_path: str,
    model_name: str | None = None,
) -> JobResult:
    """Report a forest's feature importances and split counts, and write its first tree's rules."""
    catalogue = store.load_catalogue(spark, model_path)
    if model_name is not None:
        catalogue = catalogue.only(model_name)
    summary_df = scratch.materialize_local(
        explain.summarize_features(catalogue), MAX_REPORTED_FEATURES, "features"
    )
    report = {"features": [row.asDict() for row in sorted(summary_df.collect())]}
    if not report["features"]:
        raise LookupError(f"{model_path} has no forest {model_name or 'at all'}")
    with publishing(spark, output_path) as staging_dir:
        rules_df = explain.extract_tree_rules(catalogue.forests().first_trees())
        exports.write_rules(rules_df, staging_dir)
        write_report(spark, f"{staging_dir}/{METADATA_DIR}", report)
    return JobResult(summary_df, report, output_path)


def export_model(spark: SparkSession, model_path: str) -> JobResult:
    """Export a trained forest's nodes and ordered feature names as tables alongside the model."""
    export_dir = store.export_model(spark, model_path)
    catalogue = store.load_catalogue(spark, export_dir)
    report = {
        "features": catalogue.models.first().feature_names,
        "nodes": catalogue.nodes.count(),
    }
    return JobResult(catalogue.name_features(catalogue.nodes), report, export_dir)
