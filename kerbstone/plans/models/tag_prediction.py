"""Prediction of missing, generic or unparseable tag values, trained on the ways where they are known."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import HashingTF, StringIndexerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    concat_ws,
    flatten,
    get,
    isnotnull,
    lit,
    transform,
    when,
)

from kerbstone.functions import rings
from kerbstone.functions.parsing import parse_int
from kerbstone.functions.tags import (
    BUILDING_KEY,
    HIGHWAY_KEY,
    HUMP_TAG,
    first_tag_value,
)
from kerbstone.operators.aggregates import count_by
from kerbstone.operators.elements import (
    explode_distinct_node_refs,
    located_nodes,
    nodes_with_tag,
    ways_with_key,
)
from kerbstone.operators.joins import filter_refs_to_nodes
from kerbstone.operators.outlines import with_way_points
from kerbstone.workspace import materialize

BUILDING_TYPES = ("house", "garage", "apartments", "retail", "industrial")
# Ways last edited before this timestamp are used for training; the rest are held out for evaluation.
TRAINING_END = datetime(2021, 1, 1, tzinfo=UTC)

_SPEED_KEY = "maxspeed"
# Every key and tag is hashed into one of this many features.
_NUM_TAG_FEATURES = 256
_MISSING_VALUE = -1


def predict_building_type(
    ways: DataFrame, nodes: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return `(way_id, tagged_type, predicted_type)` for buildings tagged only `yes` and held-out labeled buildings.

    The features are the size and shape of the footprint, using the nodes that have coordinates, and the other tags.
    """
    buildings = ways_with_key(
        ways,
        BUILDING_KEY,
        label=first_tag_value(BUILDING_KEY),
        edited_at="edited_at",
        words=_tag_tokens(BUILDING_KEY),
        levels=parse_int(first_tag_value("building:levels")),
        corners=rings.distinct_ref_count(),
    ).filter(col("label").isin("yes", *BUILDING_TYPES))
    footprint = col("points")
    shape_features = with_way_points(buildings, located_nodes(nodes)).select(
        "way_id",
        rings.area_m2(footprint).alias("area"),
        rings.perimeter_m(footprint).alias("perimeter"),
    )
    is_training = (col("edited_at") < training_end) & (col("label") != "yes")
    numeric_cols = ["area", "perimeter", "corners", "levels"]
    predictions = _fit_and_predict(
        buildings.join(shape_features, "way_id", "left"), numeric_cols, is_training
    )
    return predictions.toDF("way_id", "tagged_type", "predicted_type")


def predict_speed_limit(
    ways: DataFrame, nodes: DataFrame, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Return `(way_id, tagged_speed, predicted_speed)` for the highways outside the training set.

    A speed limit is valid if it is one to three digits. The features are the other tags and the speed hump count.
    """
    speed_limit = first_tag_value(_SPEED_KEY)
    highways = ways_with_key(
        ways,
        HIGHWAY_KEY,
        label=when(
            speed_limit.rlike(r"\A\d{1,3}\z"),
            speed_limit.try_cast("int").cast("string"),
        ),
        edited_at="edited_at",
        words=_tag_tokens(_SPEED_KEY),
        lanes=parse_int(first_tag_value("lanes")),
    )
    humps = filter_refs_to_nodes(
        explode_distinct_node_refs(highways, "way_id"), nodes_with_tag(nodes, HUMP_TAG)
    )
    examples = highways.join(count_by(humps, "way_id", "humps"), "way_id", "left")
    predictions = _fit_and_predict(
        examples,
        ["humps", "lanes"],
        (col("edited_at") < training_end) & isnotnull("label"),
    )
    speeds = predictions.withColumns(
        {name: col(name).cast("int") for name in ("label", "predicted")}
    )
    return speeds.toDF("way_id", "tagged_speed", "predicted_speed")


def _tag_tokens(target_key: str) -> Column:
    """Return distinct `key` and `key=value` tokens, excluding `target_key` regardless of case or surrounding whitespace."""
    feature_tags = F.filter(
        "tags", lambda tag: ~tag["k"].rlike(rf"(?i)\A\s*{target_key}\s*\z")
    )
    tokens = transform(
        feature_tags, lambda tag: array(tag["k"], concat_ws("=", tag["k"], tag["v"]))
    )
    return array_distinct(flatten(tokens))


def _fit_and_predict(
    examples: DataFrame, numeric_cols: Sequence[str], is_training: Column
) -> DataFrame:
    """Fit a random forest on `words` and `numeric_cols`, and return `(way_id, label, predicted)` for non-training rows."""
    columns = [
        "way_id",
        "label",
        "words",
        *numeric_cols,
        is_training.eqNullSafe(True).alias("is_training"),
    ]
    examples = materialize(
        examples.select(*columns).fillna(_MISSING_VALUE, list(numeric_cols)), "examples"
    )
    # Safe to collect: a label is one of a few building types or a speed of up to three digits.
    labels = sorted(
        row["label"]
        for row in examples.filter("is_training").select("label").distinct().collect()
    )
    if len(labels) < 2:
        constant_prediction = lit(next(iter(labels), None)).cast("string")
        return examples.filter("NOT is_training").select(
            "way_id", "label", constant_prediction.alias("predicted")
        )

    vectorizer = HashingTF(
        numFeatures=_NUM_TAG_FEATURES, binary=True, inputCol="words", outputCol="tags"
    )
    assembler = VectorAssembler(inputCols=["tags", *numeric_cols], outputCol="features")
    encoded = assembler.transform(vectorizer.transform(examples))
    # "keep" adds an unused class so that the model is never binary. A binary forest's training summary
    # serializes the SparkSession to the executors, which fails once the session has observed a metric.
    indexer = StringIndexerModel.from_labels(
        labels, inputCol="label", outputCol="class_no", handleInvalid="keep"
    )
    forest = RandomForestClassifier(
        labelCol="class_no",
        numTrees=16,
        maxDepth=9,
        minInstancesPerNode=2,
        featureSubsetStrategy="0.5",
        seed=1,
    )
    model = forest.fit(indexer.transform(encoded.filter("is_training")))
    predicted = get(lit(labels), col("prediction").cast("int"))
    return model.transform(encoded.filter("NOT is_training")).select(
        "way_id", "label", predicted.alias("predicted")
    )
