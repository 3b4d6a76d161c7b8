"""Resolve raw manufacturer names to canonical names by rule, falling back to similarity clustering."""

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from starmill.functions.fuzzy import token_sort_score
from starmill.operators.graph import (
    connected_components,
    min_by_sort_key,
    greedy_leaders,
    lazy_greedy_leaders,
)
from starmill.operators.joins import balanced_join, look_up
from starmill.operators.similarity import (
    SimilarityIndex,
    approximate_search,
    exact_search,
)
from starmill.operators.tfidf import compute_tfidf
from starmill.plans.manufacturers.names import apply_rules
from starmill.sources.scratch import materialize

# Two base names match if both of their scores exceed these thresholds.
COSINE_THRESHOLD = 0.80
TOKEN_SCORE_THRESHOLD = 80


def check_pairs(pairs: DataFrame) -> DataFrame:
    """Verify candidate pairs by token sort score, returning (earlier, later, token_score, accepted)."""
    scored_df = pairs.drop("cosine").withColumn(
        "token_score", token_sort_score("earlier", "later")
    )
    return scored_df.withColumn("accepted", col("token_score") > TOKEN_SCORE_THRESHOLD)


class NameResolver:
    """Maps distinct raw names (`mfr_raw`) to canonical names, computing each step on first use.

    With `approximate`, a few similar pairs may be missed in exchange for speed on very large inputs.
    """

    def __init__(self, names_df: DataFrame, approximate: bool = False):
        self._input = names_df
        self._prepare_search = approximate_search if approximate else exact_search

    @cached_property
    def names(self) -> DataFrame:
        """Rule results as (mfr_raw, known_name, base_name); exactly one of the last two is non-null."""
        return materialize(apply_rules(self._input))

    @cached_property
    def terms(self) -> DataFrame:
        """TF-IDF scores for the character n-grams of the distinct base names."""
        return compute_tfidf(self.names.selectExpr("base_name AS text"))

    @cached_property
    def search(self) -> SimilarityIndex:
        """The cosine similarity index over the base names."""
        return self._prepare_search(self.terms, COSINE_THRESHOLD)

    @cached_property
    def links(self) -> DataFrame:
        """The edges of the similarity graph: (earlier, later) for every accepted pair."""
        return _get_accepted_pairs(self.search.pairs())

    @cached_property
    def crowds(self) -> DataFrame | None:
        """Names that may have too many edges to enumerate, as (key, text). None if there are none, as is typical."""
        dense_groups_df = self.search.crowds()
        return None if dense_groups_df.isEmpty() else materialize(dense_groups_df)

    @cached_property
    def followers(self) -> DataFrame:
        """Base names assigned to a shorter or alphabetically earlier cluster leader, as (text, leader)."""
        if self.crowds is None:
            return greedy_leaders(self.links)
        texts_df = self.search.vectors.select("text")
        return lazy_greedy_leaders(
            texts_df,
            self.crowds,
            lambda seeds_df: _get_accepted_pairs(self.search.pairs_from(seeds_df)),
        )

    def mapping(self) -> DataFrame:
        """Return (mfr_raw, mfr_clean) for every name."""
        return self._resolved().select("mfr_raw", "mfr_clean")

    def statistics(self) -> DataFrame:
        """Return a single row with the name counts at each resolution step."""
        return self._resolved().selectExpr(
            "count(*) AS names",
            "count(known_name) AS rule_resolved",
            "count(base_name) AS left_for_similarity",
            "count(DISTINCT base_name) AS base_names",
            "count(DISTINCT mfr_clean) AS clean_names",
        )

    def clusters(self) -> DataFrame:
        """Return (base_name, leader, cluster_size) for every distinct base name."""
        members_df = self._with_leader(
            self.names.select("base_name").dropna().distinct()
        )
        sizes_df = materialize(
            self.followers.groupBy("leader").agg(expr("count(*) + 1 AS cluster_size"))
        )
        return look_up(
            members_df, "leader", sizes_df, into="cluster_size", default=lit(1)
        )

    def families(self) -> DataFrame:
        """Return the similarity graph's connected components as (base_name, family, family_size, leaders).

        Leader clustering is not transitive, so a component with several leaders is worth reviewing.
        """
        members_df = connected_components(self._connecting_links()).withColumnRenamed(
            "text", "base_name"
        )
        components_df = (
            self._with_leader(members_df)
            .groupBy("component")
            .agg(
                min_by_sort_key("base_name").alias("family"),
                expr("count(*) AS family_size"),
                expr("count_if(leader = base_name) AS leaders"),
            )
        )
        return balanced_join(
            members_df, materialize(components_df), "component", "inner"
        ).drop("component")

    def _connecting_links(self) -> DataFrame:
        """Return edges that preserve the graph's connectivity. Within a cluster, edges to the leader suffice."""
        if self.crowds is None:
            return self.links
        return _get_accepted_pairs(self.search.pairs_across(self.followers)).union(
            self.followers.select("leader", "text")
        )

    def _with_leader(self, df: DataFrame) -> DataFrame:
        return look_up(
            df, "base_name", self.followers, into="leader", default=col("base_name")
        )

    def _resolved(self) -> DataFrame:
        return self._with_leader(self.names).withColumn(
            "mfr_clean", coalesce("known_name", "leader")
        )


def _get_accepted_pairs(pairs: DataFrame) -> DataFrame:
    return materialize(check_pairs(pairs)).filter("accepted").select("earlier", "later")
