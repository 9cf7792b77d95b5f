"""Fixed vocabularies of the fantasy-baseball feeds and load tables.

These values must match the feeds and tables exactly, so they are written
out as plain lists in their natural order.
"""

DEFAULT_SEASON = 2026

# ESPN stat periods: feed key -> stored stat_period label.
ESPN_PERIODS = [
    ("projections", "espn_proj"),
    ("current_season", "espn_current"),
    ("previous_season", "espn_previous"),
    ("last_7_games", "espn_last_7"),
    ("last_15_games", "espn_last_15"),
    ("last_30_games", "espn_last_30"),
]

# Savant tabular stat periods: feed key -> stored stat_period label.
SAVANT_PERIODS = [
    ("all", "savant_all"),
    ("vs_r", "savant_vs_r"),
    ("vs_l", "savant_vs_l"),
]

# Fangraphs projection periods: feed key -> stored projection_period.
FANGRAPHS_PERIODS = [
    ("projections", "preseason"),
    ("projs_updated", "updated"),
    ("ros", "ros"),
]

# Savant blobs kept whole as projection payloads (label unchanged).
SAVANT_BLOBS = ["statcast", "home_runs", "sprint_speed", "swing_take", "expected_statistics", "pitch_arsenal"]

# Stat keys that mark a stats period as a batter's or a pitcher's.
BATTER_KEYS = ["AB", "AVG", "B_BB", "B_SO", "OBP", "SLG", "singles"]
PITCHER_KEYS = ["IP", "ERA", "WHIP", "K", "ER", "P_H", "P_BB", "P_HR", "P_R"]

# The valuation scenarios a complete load carries.
SCENARIOS = ["preseason", "updated", "ros", "synthetic", "current"]

# Batting stat columns in table order; a column reads its own key unless
# aliases are listed, in which case the first non-null alias wins.
BATTING_STATS = [
    "G", "AB", "PA", "H", "singles", "doubles", "triples", "HR", "XBH", "TB", "R", "RBI",
    "SB", "CS", "SBN", "BB", "IBB", "HBP", "SF", "SAC", "SO", "GDP",
    "AVG", "OBP", "SLG", "OPS", "BABIP", "ISO", "wOBA",
    "exit_velo", "adj_exit_velo", "launch_angle", "attack_angle", "attack_dir", "bat_speed",
    "swing_length", "swing_path_tilt", "swing_miss_pct", "swings", "takes", "whiffs",
    "barrel_rate", "barrels_per_bbe_pct", "barrels_per_pa_pct", "barrels_total", "hard_hit_rate", "hardhit_pct",
    "batter_run_value_per_100", "xAVG", "xOBP", "xSLG", "xwOBA", "xAVGdiff", "xOBPdiff", "xSLGdiff",
    "BB_pct", "K_pct", "BBdist", "Kdist",
    "BIP", "pitches", "total_pitches", "pitch_percent", "run_exp", "rate_ideal_attack_angle",
    "percieved_velo", "pitch_velo", "wOBAdiff",
    "barrels_per_bbe_pct_pct_rnk", "barrels_per_pa_pct_pct_rnk", "barrels_total_pct_rnk", "hardhit_pct_pct_rnk",
]
BATTING_ALIASES = {"BB": ["BB", "B_BB"], "IBB": ["IBB", "B_IBB"], "SO": ["SO", "B_SO", "K"]}
BATTING_INTEGER_STATS = ["swings", "takes", "whiffs", "barrels_total"]

# Pitching stat columns in table order, with their alias keys.
PITCHING_STATS = [
    "GP", "GS", "OUTS", "IP", "TBF", "H", "R", "ER", "HR", "BB", "IBB", "K",
    "HBP", "WP", "BK", "W", "L", "WPCT", "QS", "SV", "HLD", "SVHD", "SVO", "BLSV", "SV_pct",
    "ERA", "WHIP", "OBA", "OOBP", "k_bb_ratio", "k_per_9", "bb_per_9",
    "velo", "spin_rate", "eff_min_vel", "percieved_velo", "release_extension", "release_pos_x", "release_pos_z",
    "break_z", "induced_break_z", "break_x_arm_side", "break_x_batter_in", "arm_angle",
    "pitcher_run_exp", "pitcher_run_value_per_100",
    "exit_velo", "adj_exit_velo", "launch_angle", "swing_miss_pct", "swings", "takes", "whiffs",
    "xAVG", "xOBP", "xSLG", "xwOBA", "xAVGdiff", "xOBPdiff", "xSLGdiff",
    "AVG", "OBP", "SLG", "BABIP", "ISO", "BB_pct", "K_pct", "BBdist", "BIP", "PA",
    "pitches", "total_pitches", "pitch_percent",
    "barrels_per_bbe_pct", "barrels_per_bbe_pct_pct_rnk", "barrels_per_pa_pct", "barrels_per_pa_pct_pct_rnk",
    "barrels_total", "barrels_total_pct_rnk", "hardhit_pct", "hardhit_pct_pct_rnk",
    "rate_ideal_attack_angle", "run_exp", "wOBA", "wOBAdiff",
]
PITCHING_ALIASES = {"H": ["H", "P_H"], "R": ["R", "P_R"], "HR": ["HR", "P_HR"], "BB": ["BB", "P_BB"], "IBB": ["IBB", "P_IBB"]}
PITCHING_INTEGER_STATS = ["swings", "takes", "whiffs"]

# Roster position fields of a team document, in reading order.
ROSTER_FIELDS = ["c", "first_base", "second_base", "third_base", "shortstop", "util",
                 "outfield", "sp", "rp", "bench", "injured_list"]

# Position-summary CSV measures and categories; columns are <measure>_<category>.
SUMMARY_MEASURES = ["budget", "pool_total_z", "dollars_per_z", "replacement_baseline"]
SUMMARY_CATEGORIES = ["R", "HR", "RBI", "SBN", "OBP", "SLG", "IP", "ERA", "WHIP", "K/9", "QS", "SVHD"]
SUMMARY_COLUMNS = [f"{m}_{c}" for m in SUMMARY_MEASURES for c in SUMMARY_CATEGORIES]

# The fourteen exported load tables, parents before children.
LOAD_TABLES = [
    "players", "player_stats_batting", "player_stats_pitching", "player_projections",
    "player_valuations", "player_valuation_details", "leagues", "league_scoring_categories",
    "teams", "roster_slots", "player_fantasy_assignments", "matchups", "matchup_categories",
    "position_summary",
]
