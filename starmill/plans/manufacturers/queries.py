"""Queries that expose each step of manufacturer name resolution on the raw aircraft tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from starmill.operators.rows import union_all
from starmill.operators.tfidf import l2_normalize
from starmill.plans.manufacturers.label_model import (
    evaluate_holdout,
    select_holdout_set,
    predict_labels,
)
from starmill.plans.manufacturers.mapping import (
    ensure_mapping,
    extend_mapping,
    find_mapping_gaps,
    open_mapping,
    compute_pairwise_agreement,
    read_mapping,
    store_mapping,
)
from starmill.plans.manufacturers.names import (
    apply_rules,
    find_loose_matches,
    count_manufacturer_names,
)
from starmill.plans.manufacturers.resolution import NameResolver, check_pairs
from starmill.sources.tables import read_source
from starmill.sources.warehouse import Warehouse

_PAIR_NAMES = {"earlier": "name_a", "later": "name_b"}


def mfr_name_population(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distinct manufacturer names in both aircraft sources, with their row counts."""
    registry_df = read_source(spark, source_dir, "raw_registry")
    return count_manufacturer_names(
        registry_df, read_source(spark, source_dir, "raw_aircraft_db")
    )


def mfr_known_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each name with the known manufacturer that the keyword rules assign to it, if any."""
    return apply_rules(mfr_name_population(spark, source_dir)).select(
        "mfr_raw", "known_name"
    )


def mfr_loose_rule_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return names that match a keyword rule only inside a longer word and may be false positives."""
    return find_loose_matches(mfr_name_population(spark, source_dir))


def mfr_base_names(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the names that no rule resolves, with legal forms and punctuation stripped."""
    return (
        apply_rules(mfr_name_population(spark, source_dir))
        .filter("known_name IS NULL")
        .drop("known_name")
    )


def mfr_name_tfidf(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the character n-gram TF-IDF vector of each base name, one row per name and n-gram."""
    return l2_normalize(_build_resolver(spark, source_dir).terms).selectExpr(
        "text AS base_name", "gram", "term_count", "text_count AS name_count", "weight"
    )


def mfr_cosine_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all pairs of base names whose cosine similarity is above the threshold."""
    return (
        _build_resolver(spark, source_dir)
        .search.pairs()
        .withColumnsRenamed(_PAIR_NAMES)
    )


def mfr_pairs_approx(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find similar pairs by approximate search, for inputs too large for exact search. May miss some pairs."""
    resolver = NameResolver(mfr_name_population(spark, source_dir), approximate=True)
    return resolver.search.pairs().withColumnsRenamed(_PAIR_NAMES)


def mfr_token_sort_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accept or reject each candidate pair by its token sort score, which ignores word order."""
    return check_pairs(
        _build_resolver(spark, source_dir).search.pairs()
    ).withColumnsRenamed(_PAIR_NAMES)


def mfr_leader_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each base name with its cluster leader. Shorter names take priority as leaders."""
    return _build_resolver(spark, source_dir).clusters()


def mfr_similarity_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the connected components of the name similarity graph, with the number of clusters in each."""
    return _build_resolver(spark, source_dir).families()


def mfr_mapping_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the input names, the names resolved by rules, and the resulting distinct manufacturers."""
    return _build_resolver(spark, source_dir).statistics()


def mfr_mapping(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Map every raw name to its canonical name, overwrite the stored CSV mapping, and read it back."""
    table = open_mapping(Warehouse(spark, warehouse_dir))
    ensure_mapping(table, mfr_name_population(spark, source_dir), refresh=True)
    return read_mapping(table)


def mfr_mapping_reuse(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report mapping coverage over three runs: build from the registry, reuse for both sources, then refresh."""
    table = open_mapping(Warehouse(spark, warehouse_dir))
    names_df = mfr_name_population(spark, source_dir)
    runs = [
        (names_df.filter("registry_rows > 0"), False),
        (names_df, False),
        (names_df, True),
    ]
    run_stats = []
    for run_no, (input_df, refresh) in enumerate(runs, start=1):
        action = ensure_mapping(table, input_df, refresh)
        joined_df = (
            read_mapping(table)
            .selectExpr("*", "true AS mapped")
            .join(input_df, "mfr_raw", "full")
        )
        run_stats.append(
            joined_df.select(
                lit(run_no).alias("run_no"),
                lit(action).alias("action"),
                expr("count(mapped) AS mapping_rows"),
                expr("count(DISTINCT mfr_clean) AS clean_names"),
                expr("count_if(mapped IS NULL) AS unmapped_names"),
            )
        )
    return union_all(run_stats)


def mfr_mapping_extend(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extend the curated aliases with an entry for every new raw name and store the result as the mapping."""
    extended_df = extend_mapping(
        read_source(spark, source_dir, "mfr_aliases"),
        mfr_name_population(spark, source_dir),
    )
    store_mapping(open_mapping(Warehouse(spark, warehouse_dir)), extended_df)
    return extended_df


def mfr_alias_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report source names missing from the curated aliases, and aliases that are no longer used."""
    return find_mapping_gaps(
        read_source(spark, source_dir, "mfr_aliases"),
        mfr_name_population(spark, source_dir),
    )


def mfr_mapping_agreement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute pairwise precision and recall of the automatic mapping against the curated labels."""
    return compute_pairwise_agreement(
        _build_resolver(spark, source_dir).mapping(),
        read_source(spark, source_dir, "mfr_aliases"),
    )


def mfr_label_model(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Predict labels for the holdout set and for names missing from the alias list.

    Predictions are stored as `audit.label_proposals`, and holdout metrics as
    `audit.label_model_quality`. The alias list is not modified.
    """
    aliases_df = read_source(spark, source_dir, "mfr_aliases")
    warehouse = Warehouse(spark, warehouse_dir)
    labeled_df = aliases_df.filter("mfr_clean IS NOT NULL")
    holdout_df = select_holdout_set(labeled_df)
    unlisted_df = mfr_name_population(spark, source_dir).join(
        aliases_df, "mfr_raw", "anti"
    )
    inference_df = holdout_df.selectExpr("mfr_raw", "'held_out' AS role").union(
        unlisted_df.selectExpr("mfr_raw", "'unlisted'")
    )
    predictions_df = predict_labels(
        labeled_df.join(holdout_df, "mfr_raw", "anti"), inference_df
    )
    predictions_df = warehouse.store("audit.label_proposals", predictions_df)
    warehouse.store(
        "audit.label_model_quality", evaluate_holdout(predictions_df, holdout_df)
    )
    return predictions_df


def _build_resolver(spark: SparkSession, source_dir: str) -> NameResolver:
    return NameResolver(mfr_name_population(spark, source_dir))
