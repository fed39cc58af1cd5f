"""Registry of the library's jobs, grouped by area."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rosterlake.plans.history.directory_versions import player_universe_history
from rosterlake.plans.history.game_log import game_log_restatement, rostered_game_log
from rosterlake.plans.history.intervals import (
    roster_intervals,
    roster_intervals_incremental,
)
from rosterlake.plans.history.merges import (
    box_score_latest,
    schedule_upsert,
    transactions_merge,
)
from rosterlake.plans.learning.batters import batter_archetypes, similar_batters
from rosterlake.plans.learning.cut_risk import cut_risk_model
from rosterlake.plans.learning.forecast import points_forecast
from rosterlake.plans.learning.parks import park_adjusted_ratings
from rosterlake.plans.learning.prices import auction_price_model
from rosterlake.plans.loads.box_scores import box_score_daily_load
from rosterlake.plans.loads.directory import player_universe_load
from rosterlake.plans.loads.game_types import game_types_load
from rosterlake.plans.loads.player_search import player_information, player_search_split
from rosterlake.plans.loads.schedule import schedule_daily_load
from rosterlake.plans.loads.transactions import league_transactions_load
from rosterlake.plans.models.box_scores import player_box_scores, refined_box_scores
from rosterlake.plans.models.build import build_all_models
from rosterlake.plans.models.cleaned import (
    box_score_clean,
    player_list,
    schedule_latest,
    team_map,
    transactions_clean,
)
from rosterlake.plans.models.ledger import transaction_math
from rosterlake.plans.models.rosters import player_roster_over_time, roster_journey
from rosterlake.plans.networks.identities import (
    franchise_groups,
    player_identity_groups,
)
from rosterlake.plans.networks.trades import trade_chain_depth, trade_network_rank
from rosterlake.plans.players.distributions import age_curve, approx_points_quantiles
from rosterlake.plans.players.form import hitting_streaks, recent_form, rolling_points
from rosterlake.plans.players.rankings import (
    free_agent_leaders,
    position_leaders,
    rescore_schemes,
)
from rosterlake.plans.players.seasons import batter_season_stats, pitcher_season_stats
from rosterlake.plans.quality.box_scores import (
    box_score_coverage,
    box_score_quarantine,
    stat_corrections,
)
from rosterlake.plans.quality.expectations import data_quality_tests
from rosterlake.plans.quality.feeds import column_name_audit, reply_health
from rosterlake.plans.quality.frequent_values import approx_frequent_values
from rosterlake.plans.quality.league import (
    roster_reconciliation,
    team_name_conflicts,
    transaction_sequence_audit,
)
from rosterlake.plans.quality.load_metrics import approx_load_counts, daily_load_metrics
from rosterlake.plans.quality.profiles import (
    column_type_audit,
    numeric_profile,
    schedule_typed,
    text_profile,
)
from rosterlake.plans.quality.schedule import schedule_revisions
from rosterlake.plans.refreshes import full_lake_refresh, league_refresh_chain
from rosterlake.plans.staging.gaps import partition_gap_report
from rosterlake.plans.staging.log_export import ordered_log_export
from rosterlake.plans.staging.refresh import daily_refresh_chain
from rosterlake.plans.staging.rollups import (
    box_score_history_build,
    box_score_monthly_rollup,
    schedule_history_build,
    schedule_monthly_rollup,
)
from rosterlake.plans.staging.schedule_days import (
    recent_schedule_window,
    schedule_backfill,
    schedule_text_export,
)
from rosterlake.plans.teams.advice import roster_move_recommendations
from rosterlake.plans.teams.lineups import best_weekly_lineup
from rosterlake.plans.teams.market import auction_prices, trade_outcomes
from rosterlake.plans.teams.rosters import (
    monthly_roster_snapshots,
    ownership_stints,
    team_payroll_running,
)
from rosterlake.plans.teams.rotations import best_weekly_rotation
from rosterlake.plans.teams.standings import (
    salary_value,
    team_points_subtotals,
    team_standings,
)
from rosterlake.streaming.box_scores import (
    stream_box_reply_load,
    stream_player_totals,
    stream_rostered_lines,
)
from rosterlake.streaming.league import (
    stream_current_roster,
    stream_hourly_transactions,
)
from rosterlake.streaming.schedule import (
    stream_box_schedule_match,
    stream_schedule_latest,
)

Job = Callable[..., DataFrame]

AREAS: dict[str, tuple[Job, ...]] = {
    "refreshes": (full_lake_refresh, league_refresh_chain),
    "loads": (
        schedule_daily_load,
        box_score_daily_load,
        game_types_load,
        player_universe_load,
        player_search_split,
        player_information,
        league_transactions_load,
    ),
    "staging": (
        schedule_monthly_rollup,
        schedule_history_build,
        box_score_monthly_rollup,
        box_score_history_build,
        daily_refresh_chain,
        schedule_backfill,
        partition_gap_report,
        recent_schedule_window,
        schedule_text_export,
        ordered_log_export,
    ),
    "models": (
        schedule_latest,
        box_score_clean,
        transactions_clean,
        player_list,
        team_map,
        transaction_math,
        roster_journey,
        player_roster_over_time,
        player_box_scores,
        refined_box_scores,
        build_all_models,
    ),
    "history": (
        roster_intervals,
        box_score_latest,
        rostered_game_log,
        schedule_upsert,
        transactions_merge,
        roster_intervals_incremental,
        game_log_restatement,
        player_universe_history,
    ),
    "quality": (
        column_name_audit,
        column_type_audit,
        numeric_profile,
        text_profile,
        daily_load_metrics,
        data_quality_tests,
        box_score_quarantine,
        box_score_coverage,
        schedule_revisions,
        stat_corrections,
        team_name_conflicts,
        transaction_sequence_audit,
        roster_reconciliation,
        approx_load_counts,
        approx_frequent_values,
        reply_health,
        schedule_typed,
    ),
    "players": (
        batter_season_stats,
        pitcher_season_stats,
        recent_form,
        rolling_points,
        position_leaders,
        hitting_streaks,
        rescore_schemes,
        age_curve,
        free_agent_leaders,
        approx_points_quantiles,
    ),
    "teams": (
        team_standings,
        team_points_subtotals,
        team_payroll_running,
        monthly_roster_snapshots,
        ownership_stints,
        salary_value,
        trade_outcomes,
        auction_prices,
        best_weekly_lineup,
        best_weekly_rotation,
        roster_move_recommendations,
    ),
    "networks": (
        franchise_groups,
        player_identity_groups,
        trade_network_rank,
        trade_chain_depth,
    ),
    "learning": (
        similar_batters,
        park_adjusted_ratings,
        points_forecast,
        auction_price_model,
        cut_risk_model,
        batter_archetypes,
    ),
    "streaming": (
        stream_box_reply_load,
        stream_schedule_latest,
        stream_player_totals,
        stream_current_roster,
        stream_rostered_lines,
        stream_hourly_transactions,
        stream_box_schedule_match,
    ),
}

JOBS: dict[str, Job] = {job.__name__: job for jobs in AREAS.values() for job in jobs}
