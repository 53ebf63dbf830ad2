"""Compare each built-in query with its reference SQL on typical, edge-case and empty tables."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from edgeloom.queries import files, graph, paths, ranking, streams, triangles, updates
from edgeloom.queries.catalog import Query, all_queries
from tests.support import assert_same_table, run_sql

SQL_BY_QUERY = {
    graph.follower_count: graph.FOLLOWER_COUNT_SQL,
    graph.degrees: graph.DEGREES_SQL,
    graph.degree_distribution: graph.DEGREE_DISTRIBUTION_SQL,
    graph.top_followed: graph.TOP_FOLLOWED_SQL,
    graph.graph_profile: graph.GRAPH_PROFILE_SQL,
    graph.capped_subgraph: graph.CAPPED_SUBGRAPH_SQL,
    graph.reverse_edges: graph.REVERSE_EDGES_SQL,
    graph.weighted_edges: graph.WEIGHTED_EDGES_SQL,
    graph.adjacency_set: graph.ADJACENCY_SET_SQL,
    graph.adjacency_bag: graph.ADJACENCY_BAG_SQL,
    graph.mutual_follows: graph.MUTUAL_FOLLOWS_SQL,
    graph.crawl_diff: graph.CRAWL_DIFF_SQL,
    paths.two_hop_paths: paths.TWO_HOP_PATHS_SQL,
    paths.two_hop_count: paths.TWO_HOP_COUNT_SQL,
    paths.closing_edges: paths.CLOSING_EDGES_SQL,
    paths.closing_edge_counts: paths.CLOSING_EDGE_COUNTS_SQL,
    paths.path_hubs: paths.PATH_HUBS_SQL,
    paths.walk_counts: paths.WALK_COUNTS_SQL,
    paths.follow_suggestions: paths.FOLLOW_SUGGESTIONS_SQL,
    paths.two_hop_audience: paths.TWO_HOP_AUDIENCE_SQL,
    paths.similar_accounts: paths.SIMILAR_ACCOUNTS_SQL,
    triangles.triangles_auto: triangles.WALK_TRIANGLES_SQL,
    triangles.triangles_broadcast: triangles.WALK_TRIANGLES_SQL,
    triangles.triangles_adjacency_bag: triangles.WALK_TRIANGLES_SQL,
    triangles.triangles_merge: triangles.NO_RETURN_TRIANGLES_SQL,
    triangles.triangles_shuffle_hash: triangles.NO_RETURN_TRIANGLES_SQL,
    triangles.triangles_adjacency_set: triangles.SET_LOOKUP_TRIANGLES_SQL,
    triangles.id_cap_sweep: triangles.ID_CAP_SWEEP_SQL,
    triangles.triangle_list: triangles.TRIANGLE_LIST_SQL,
    triangles.triangles_per_account: triangles.TRIANGLES_PER_ACCOUNT_SQL,
    triangles.clustering_coefficients: triangles.CLUSTERING_COEFFICIENTS_SQL,
    triangles.closed_triad_census: triangles.CLOSED_TRIAD_CENSUS_SQL,
    files.edges_from_text: files.TEXT_EDGES_SQL,
    files.edges_from_csv: files.CSV_EDGES_SQL,
    files.follower_count_tsv_job: files.EVEN_TOKEN_COUNT_SQL,
    files.follower_count_tuple_job: files.LAST_FIELD_COUNT_SQL,
    files.follower_count_csv_job: files.LAST_FIELD_COUNT_SQL,
    files.reader_disagreements: files.READER_DISAGREEMENTS_SQL,
    files.last_word_count_job: files.LAST_WORD_COUNT_SQL,
    files.word_count: files.WORD_COUNT_SQL,
    files.path_count_job: files.RAW_PATH_COUNT_SQL,
    files.triangles_two_stage_job: files.TWO_STAGE_TRIANGLES_SQL,
    files.triangles_no_return_job: files.RAW_NO_RETURN_TRIANGLES_SQL,
    files.triangles_closed_walks_job: files.CSV_WALK_TRIANGLES_SQL,
    files.triangles_set_lookup_job: files.RAW_SET_LOOKUP_TRIANGLES_SQL,
    files.unreadable_line_stop_job: files.STRICT_RUNS_SQL,
    files.edge_file_ingest: files.LINE_OUTCOMES_SQL,
    files.edge_file_validation: files.LINE_FINDINGS_SQL,
    ranking.pagerank_graph: ranking.ACCOUNT_RANKS_SQL,
    ranking.pagerank_top: ranking.TOP_RANKS_SQL,
    ranking.rank_vs_followers: ranking.RANK_VS_FOLLOWERS_SQL,
    ranking.pagerank_resume: ranking.RESUMED_RANKS_SQL,
    ranking.account_summary: ranking.ACCOUNT_SUMMARY_SQL,
    ranking.uniform_ranks: ranking.UNIFORM_RANKS_SQL,
    ranking.pagerank_first_ids: ranking.FIRST_PAGE_RANKS_SQL,
    ranking.pagerank_no_jump: ranking.NO_JUMP_RANKS_SQL,
    ranking.pagerank_history: ranking.RANK_HISTORY_SQL,
    ranking.pagerank_one_step: ranking.ONE_STEP_SQL,
    ranking.pagerank_rank_file_job: ranking.RANKS_FROM_FILE_SQL,
    ranking.rank_trap_audit: ranking.RANK_TRAPS_SQL,
    ranking.ranking_input_job: ranking.RANK_INPUT_SQL,
    ranking.rank_file_validation: ranking.RANK_PROBLEMS_SQL,
    ranking.pagerank_by_topic: ranking.TOPIC_RANKS_SQL,
    ranking.hubs_and_authorities: ranking.HUBS_AND_AUTHORITIES_SQL,
    updates.edge_table_merge: updates.CURRENT_EDGES_SQL,
    updates.follower_count_upsert: updates.FOLLOWER_CHANGES_SQL,
    updates.triangle_count_update: updates.TRIANGLE_CHANGES_SQL,
    updates.pagerank_refresh: updates.REFRESHED_RANKS_SQL,
    updates.follow_history_job: updates.FOLLOW_PERIODS_SQL,
    updates.new_follow_origins: updates.FOLLOW_ORIGINS_SQL,
    streams.stream_follower_count: streams.RAW_FOLLOWER_COUNT_SQL,
    streams.stream_path_count: streams.EDGE_AND_PATH_TOTALS_SQL,
    streams.stream_triangle_count: streams.EDGE_AND_TRIANGLE_TOTALS_SQL,
    streams.stream_edge_state: streams.PAIR_STATES_SQL,
    streams.stream_daily_follows: streams.DAILY_FOLLOWS_SQL,
    streams.stream_trending_accounts: streams.TRENDING_ACCOUNTS_SQL,
    streams.stream_follow_bursts: streams.FOLLOW_BURSTS_SQL,
    streams.stream_follow_backs: streams.FOLLOW_BACKS_SQL,
}
QUERIES_WITHOUT_SQL = [
    query for query in all_queries().values() if query not in SQL_BY_QUERY
]

# Maps each data directory fixture to the Spark session fixture used to read it.
SESSION_FIXTURES = {
    "small_dir": "spark",
    "awkward_dir": "strained",
    "empty_dir": "spark",
}

Results = dict[tuple[Query, str], Future[pa.Table]]


@pytest.fixture(scope="module")
def results(request: pytest.FixtureRequest) -> Iterator[Results]:
    """Run the selected tests' queries concurrently, as a single query on such small tables leaves most cores idle."""

    def run_query(query: Query, session: SparkSession, data_dir: str) -> pa.Table:
        return query(session, data_dir).toArrow()

    cases = [
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    get_fixture = request.getfixturevalue
    yield {
        (query, folder): pool.submit(
            run_query, query, get_fixture(SESSION_FIXTURES[folder]), get_fixture(folder)
        )
        for query, folder in ((case["query"], case["folder"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
@pytest.mark.parametrize("folder", SESSION_FIXTURES)
def test_query_matches_reference_sql(
    query: Query, folder: str, results: Results, request: pytest.FixtureRequest
) -> None:
    expected = run_sql(SQL_BY_QUERY[query], request.getfixturevalue(folder))
    assert_same_table(results[query, folder].result(), expected)
