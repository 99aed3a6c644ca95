"""Price model persistence, as three input tables or as one atomically replaced bundle."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from flatlens.operators.scoring import PriceModel
from flatlens.operators.staging import run_concurrently
from flatlens.schemas import FEATURE_RANGES, FEATURES, TABLES
from flatlens.sources.tables import read_table
from flatlens.sources.versions import Folder, VersionedOutput

BUNDLE = "model_bundle"

# File format and schema of each bundle artifact.
BUNDLE_ARTIFACTS = {
    "trees": ("parquet", TABLES["model_trees"]),
    "labels": ("parquet", TABLES["model_labels"]),
    "catalog": ("json", TABLES["model_catalog"]),
    "features": ("json", FEATURE_RANGES),
}


def read_model(
    spark: SparkSession,
    input_dir: str,
    bundle_dir: str | None = None,
    without: Collection[str] = (),
) -> PriceModel:
    """Read the model from ``bundle_dir`` if given, otherwise from the input tables.

    When reading input tables, artifacts listed in ``without`` are skipped and need not exist.
    """
    if bundle_dir:
        return load_model_bundle(VersionedOutput(Folder(spark, bundle_dir)))
    trees, labels, catalog = (
        (
            None
            if artifact in without
            else read_table(spark, input_dir, f"model_{artifact}")
        )
        for artifact in ("trees", "labels", "catalog")
    )
    return PriceModel(trees, labels, catalog)


def save_model_bundle(
    model: PriceModel,
    target: VersionedOutput,
    feature_ranges: DataFrame | None = None,
    tag: str | None = None,
) -> None:
    """Publish the model with its feature order and, if known, its training feature ranges.

    The previous bundle remains current until all artifacts of the new one are written.
    """
    spark = target.folder.spark
    if feature_ranges is None:
        feature_ranges = spark.range(1).select(
            lit(",".join(FEATURES)).alias("features")
        )
    with target.publish(tag) as version:
        run_concurrently(
            spark,
            lambda: model.trees.write.parquet((version / "trees").path),
            lambda: model.labels.write.parquet((version / "labels").path),
            lambda: model.catalog.write.json((version / "catalog").path),
            lambda: feature_ranges.write.json((version / "features").path),
        )


def load_model_bundle(source: VersionedOutput) -> PriceModel:
    """Load the current bundle. Raise if an artifact is missing or the features do not match."""
    version = source.current()
    trees, labels, catalog, features = (
        _read_artifact(version, name) for name in BUNDLE_ARTIFACTS
    )
    feature_lists = [row.features for row in features.take(2)]
    if feature_lists != [",".join(FEATURES)]:
        raise ValueError(
            f"The bundle in {version.path} expects other features: {feature_lists}"
        )
    return PriceModel(trees, labels, catalog)


def load_feature_ranges(source: VersionedOutput) -> DataFrame:
    """Load the current bundle's feature order and training ranges. Unknown ranges are null."""
    return _read_artifact(source.current(), "features")


def _read_artifact(version: Folder, name: str) -> DataFrame:
    if all(file_name.startswith(("_", ".")) for file_name in (version / name).names()):
        raise FileNotFoundError(f"The bundle in {version.path} lacks its {name}")
    file_format, schema = BUNDLE_ARTIFACTS[name]
    return version.spark.read.load((version / name).path, file_format, schema)
