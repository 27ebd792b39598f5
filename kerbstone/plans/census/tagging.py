"""Tag usage statistics and association rules."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_except,
    array_position,
    array_remove,
    col,
    collect_list,
    count,
    count_if,
    explode,
    get,
    isnotnull,
    lit,
    posexplode,
    size,
    sort_array,
)

from kerbstone.operators.aggregates import argmax, count_by
from kerbstone.operators.elements import get_latest_elements, explode_tags, union_all
from kerbstone.operators.joins import skew_safe_join
from kerbstone.schemas import ELEMENT_KINDS
from kerbstone.workspace import materialize


def element_tags(elements: DataFrame) -> DataFrame:
    """Return `(kind, id, pos, k, v)` for every tag on the latest version of each element."""
    return explode_tags(get_latest_elements(elements, "tags"), "kind", "id").withColumn(
        "pos", col("pos").cast("bigint")
    )


def tag_key_statistics(elements: DataFrame) -> DataFrame:
    """Count the `nodes`, `ways`, `relations`, `uses` and `distinct_values` of each tag key.

    `top_value` is the most frequent non-null value (the smallest on ties), and `top_uses` is its count.
    """
    tags = explode_tags(get_latest_elements(elements, "tags"), "kind", "tags").filter(
        isnotnull("k")
    )
    # Counting only a key's first occurrence counts each element once and avoids a distinct count.
    is_first_occurrence = array_position("tags.k", col("k")) == col("pos") + 1
    value_counts = tags.groupBy("k", "v").agg(
        *(
            count_if((col("kind") == kind) & is_first_occurrence).alias(f"{kind}s")
            for kind in ELEMENT_KINDS
        ),
        count("*").alias("uses"),
        count("v").alias("value_uses"),
    )
    return value_counts.groupBy("k").agg(
        *(F.sum(name).alias(name) for name in ("nodes", "ways", "relations", "uses")),
        count("v").alias("distinct_values"),
        argmax("v", "value_uses").alias("top_value"),
        F.max("value_uses").alias("top_uses"),
    )


def tag_key_rules(
    elements: DataFrame, support_denominator: int = 500, min_confidence: float = 0.5
) -> DataFrame:
    """Mine association rules with one or two antecedent keys (`if_key`, `and_key`) and a consequent `then_key`.

    The minimum support is `1 / support_denominator` of the tagged elements, and the `elements` column is
    the rule's support count. `confidence` and `lift` follow the standard definitions.
    """
    key_set = sort_array(array_except("tags.k", array(lit(None))))
    baskets = get_latest_elements(elements, key_set.alias("basket")).filter(
        size("basket") > 0
    )
    baskets = materialize(count_by(baskets, "basket"), "baskets")
    tagged_count = baskets.agg(F.sum("n")).first()[0] or 0
    key_sets = _find_frequent_key_sets(
        baskets, min_count=-(-tagged_count // support_denominator), max_size=3
    )

    def select_support(keys_alias: str, count_alias: str) -> DataFrame:
        return key_sets.select(
            col("keys").alias(keys_alias), col("elements").alias(count_alias)
        )

    rules = key_sets.filter(size("keys") > 1).withColumn("then_key", explode("keys"))
    rules = rules.withColumns(
        {"lead": array_remove("keys", col("then_key")), "then": array("then_key")}
    )
    rules = skew_safe_join(
        skew_safe_join(rules, select_support("lead", "with_lead"), "lead"),
        select_support("then", "with_then"),
        "then",
    )
    confidence = col("elements") / col("with_lead")
    return rules.filter(confidence >= min_confidence).select(
        get("lead", 0).alias("if_key"),
        get("lead", 1).alias("and_key"),
        "then_key",
        "elements",
        confidence.alias("confidence"),
        (confidence * tagged_count / col("with_then")).alias("lift"),
    )


def _find_frequent_key_sets(
    baskets: DataFrame, min_count: int, max_size: int
) -> DataFrame:
    """Return frequent itemsets as `(keys, elements)` using Apriori, extending only frequent sets with frequent keys.

    `baskets` holds the distinct sorted key lists and their counts `n`. Spark's FP-growth is not used
    because it cannot cap the itemset size and would enumerate every subset of a long, frequent basket.
    """

    def filter_frequent(candidates: DataFrame) -> DataFrame:
        counts = candidates.groupBy("keys").agg(F.sum("n").alias("elements"))
        return materialize(counts.filter(col("elements") >= min_count), "key-sets")

    singletons = baskets.withColumn("key", explode("basket")).withColumn(
        "keys", array("key")
    )
    frequent_by_size = [filter_frequent(singletons)]
    # Pruning infrequent keys makes most baskets identical, so they can be aggregated.
    pruned_baskets = (
        skew_safe_join(singletons, frequent_by_size[0], "keys")
        .groupBy("basket", "n")
        .agg(sort_array(collect_list("key")).alias("rest"))
        .groupBy("rest")
        .agg(F.sum("n").alias("n"))
    )
    candidates = _extend_candidates(
        pruned_baskets.withColumn("keys", array().cast("array<string>"))
    )
    while len(frequent_by_size) < max_size:
        candidates = _extend_candidates(
            skew_safe_join(candidates, frequent_by_size[-1], "keys")
        )
        frequent_by_size.append(filter_frequent(candidates))
    return union_all(*frequent_by_size)


def _extend_candidates(candidates: DataFrame) -> DataFrame:
    """Emit one candidate per key in `rest`, appending that key to `keys` and keeping only later keys in `rest`."""
    return candidates.select("n", "keys", "rest", posexplode("rest")).select(
        "n",
        array_append("keys", col("col")).alias("keys"),
        F.slice("rest", col("pos") + 2, size("rest")).alias("rest"),
    )
