"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state,
keyed by job name. Each statement reads views named after the tables
(player_states, board_snapshots, board_pages, player_board)."""

from __future__ import annotations

from tallyrank.plans import board_sql, landing_sql, raw_sql, states_sql


def reference_sql() -> dict[str, str]:
    return {
        "current_ranking": board_sql.CURRENT_RANKING_SQL,
        "monthly_history": board_sql.MONTHLY_HISTORY_SQL,
        "average_hours": board_sql.AVERAGE_HOURS_SQL,
        "serving_table": board_sql.SERVING_TABLE_SQL,
        "hours_increments": board_sql.HOURS_INCREMENTS_SQL,
        "recency_slots": board_sql.RECENCY_SLOTS_SQL,
        "history_long": board_sql.HISTORY_LONG_SQL,
        "top_ranked": board_sql.TOP_RANKED_SQL,
        "score_rank_all": board_sql.SCORE_RANK_ALL_SQL,
        "eligible_players": board_sql.ELIGIBLE_PLAYERS_SQL,
        "keep_eligible_rows": board_sql.KEEP_ELIGIBLE_ROWS_SQL,
        "filter_current_month": board_sql.FILTER_CURRENT_MONTH_SQL,
        "register_views": board_sql.REGISTER_VIEWS_SQL,
        "rank_movement": board_sql.RANK_MOVEMENT_SQL,
        "board_changes": board_sql.BOARD_CHANGES_SQL,
        "history_month_range": board_sql.HISTORY_MONTH_RANGE_SQL,
        "history_month_range_compat": board_sql.HISTORY_MONTH_RANGE_COMPAT_SQL,
        "ranking_replay": board_sql.RANKING_REPLAY_SQL,
        "scan_player_states": states_sql.SCAN_PLAYER_STATES_SQL,
        "dedupe_player_day": states_sql.DEDUPE_PLAYER_DAY_SQL,
        "latest_rows": states_sql.LATEST_ROWS_SQL,
        "period_ends": states_sql.PERIOD_ENDS_SQL,
        "add_elapsed": states_sql.ADD_ELAPSED_SQL,
        "add_rates": states_sql.ADD_RATES_SQL,
        "weighted_score": states_sql.WEIGHTED_SCORE_SQL,
        "state_increments": states_sql.STATE_INCREMENTS_SQL,
        "counter_resets": states_sql.COUNTER_RESETS_SQL,
        "month_end_metrics": states_sql.MONTH_END_METRICS_SQL,
        "monthly_active_players": states_sql.MONTHLY_ACTIVE_PLAYERS_SQL,
        "scan_raw_snapshots": raw_sql.SCAN_RAW_SNAPSHOTS_SQL,
        "latest_snapshot": raw_sql.LATEST_SNAPSHOT_SQL,
        "parse_counters": raw_sql.PARSE_COUNTERS_SQL,
        "parse_counters_compat": raw_sql.PARSE_COUNTERS_COMPAT_SQL,
        "parse_percent": raw_sql.PARSE_PERCENT_SQL,
        "parse_duration": raw_sql.PARSE_DURATION_SQL,
        "parse_duration_compat": raw_sql.PARSE_DURATION_COMPAT_SQL,
        "add_ratios": raw_sql.ADD_RATIOS_SQL,
        "typed_snapshots": raw_sql.TYPED_SNAPSHOTS_SQL,
        "curate_newest_batch": raw_sql.CURATE_NEWEST_BATCH_SQL,
        "first_seen_states": raw_sql.FIRST_SEEN_STATES_SQL,
        "catch_up_curation": raw_sql.CATCH_UP_CURATION_SQL,
        "rerun_duplicates": raw_sql.RERUN_DUPLICATES_SQL,
        "nickname_collisions": raw_sql.NICKNAME_COLLISIONS_SQL,
        "archive_csv": raw_sql.ARCHIVE_CSV_SQL,
        "page_manifest": landing_sql.PAGE_MANIFEST_SQL,
        "audit_pages": landing_sql.AUDIT_PAGES_SQL,
    }
