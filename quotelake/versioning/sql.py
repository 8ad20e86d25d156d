"""DuckDB reference SQL that the tests use to verify the versioning queries.

These statements expand every commit's full lineage, which is simple but only suitable for small graphs.
"""

from quotelake.sources.sql import (
    feed,
    measure_columns,
    nan_to_null_columns,
    quote_columns,
    rule_counts,
)

# Shared CTEs, including lineage(head, commit_id), live (live refs), ref_lineage and shown (rows visible per ref).
history = """
edges AS (
    SELECT c.commit_id, p.commit_id AS parent
    FROM catalog_commits c JOIN catalog_commits p ON p.commit_id IN (c.parent_id, c.merge_parent_id)
), lineage AS (
    SELECT commit_id AS head, commit_id FROM catalog_commits
    UNION
    SELECT head, parent FROM lineage JOIN edges USING (commit_id)
), live AS (
    SELECT ref_name, kind, commit_id AS head FROM catalog_refs
    QUALIFY seq = max(seq) OVER (PARTITION BY ref_name) AND commit_id IS NOT NULL
), ref_lineage AS MATERIALIZED (
    SELECT ref_name, kind, commit_id FROM live JOIN lineage USING (head)
), shown AS (
    SELECT * FROM ref_lineage JOIN versioned_prices USING (commit_id)
), on_main AS (
    SELECT * FROM shown WHERE ref_name = 'main'
), current_bars AS (
    SELECT * FROM shown
    QUALIFY row_number() OVER (PARTITION BY ref_name, symbol, trade_date ORDER BY commit_id DESC) = 1
), sizes AS (
    SELECT commit_id, count(*) AS size FROM versioned_prices GROUP BY commit_id
)"""

_is_inverted = "low > high AND NOT isnan(low)"
_new_bars_ctes = f"{history}, {feed}, new_bars AS (FROM final_bars ANTI JOIN on_main USING (symbol, trade_date))"


def _ref_commits_sql(ref: str) -> str:
    return f"SELECT commit_id FROM ref_lineage WHERE ref_name = '{ref}'"


def _promotion_gate_sql(source: str, target: str) -> str:
    """Build SQL for the validation counts and outcome of promoting one set of commits to another."""
    diff_template = (
        "FROM versioned_prices WHERE commit_id IN ({}) AND commit_id NOT IN ({})"
    )
    source_only = diff_template.format(source, target)
    target_only = diff_template.format(target, source)
    return f"""
    SELECT *, CASE WHEN new_rows = 0 THEN 'up_to_date' WHEN failed_rows > 0 THEN 'failed_check'
                   WHEN conflict_keys > 0 THEN 'conflict' ELSE 'promoted' END AS outcome
    FROM (SELECT (SELECT count(*) {source_only}) AS new_rows,
                 (SELECT count(*) {source_only} AND {_is_inverted}) AS failed_rows,
                 (SELECT count(*) FROM (SELECT symbol, trade_date {source_only}
                                        INTERSECT SELECT symbol, trade_date {target_only})) AS conflict_keys)"""


SNAPSHOT_HISTORY_SQL = f"""
WITH RECURSIVE {history}
SELECT commit_id, parent_id, committed_at, author, message, merge_parent_id IS NOT NULL AS is_merge,
       coalesce(size, 0) AS rows_added, (sum(coalesce(size, 0)) OVER (ORDER BY commit_id))::BIGINT AS total_rows
FROM catalog_commits LEFT JOIN sizes USING (commit_id)
WHERE commit_id IN ({_ref_commits_sql("main")})
"""

READ_AS_OF_VERSION_SQL = f"""
WITH RECURSIVE {history}
SELECT commit_id, {quote_columns}
FROM versioned_prices JOIN lineage USING (commit_id)
WHERE head = (SELECT max(commit_id) FROM catalog_commits WHERE merge_parent_id IS NOT NULL)
"""

READ_AS_OF_TIME_SQL = f"""
WITH RECURSIVE {history}
SELECT commit_id, {quote_columns}
FROM versioned_prices JOIN lineage USING (commit_id)
WHERE head = (SELECT commit_id FROM catalog_refs WHERE ref_name = 'main' AND moved_at <= '2025-08-01 09:00:00'
              ORDER BY seq DESC LIMIT 1)
"""

TAG_READ_SQL = f"""
WITH RECURSIVE {history}
SELECT commit_id, {quote_columns} FROM shown WHERE ref_name = 'train_v1' AND kind = 'tag'
"""

ROLLBACK_BRANCH_SQL = f"""
WITH RECURSIVE {history}
SELECT commit_id, {quote_columns},
       commit_id IN ({_ref_commits_sql("eom_2025_08")})
       OR NOT EXISTS (FROM live WHERE ref_name = 'eom_2025_08' AND head IN ({_ref_commits_sql("main")})) AS still_visible
FROM on_main
"""

BRANCH_ISOLATION_SQL = f"""
WITH RECURSIVE {_new_bars_ctes}
SELECT unnest(['main', 'sandbox']) AS branch, {quote_columns} FROM on_main
UNION ALL
SELECT 'sandbox', {quote_columns} FROM new_bars
"""

BRANCH_SCHEMA_CHANGE_SQL = f"""
WITH RECURSIVE {_new_bars_ctes}
SELECT trade_date, high, low, close, adj_close AS adjusted_close, volume, symbol, channel
FROM (FROM on_main UNION ALL BY NAME FROM new_bars)
"""

WRITE_AUDIT_PUBLISH_SQL = f"""
WITH RECURSIVE {_new_bars_ctes}, audit AS (
    SELECT symbol, count(*) AS staged_rows, count(*) FILTER (low > high) AS failed_rows,
           failed_rows = 0 AS published
    FROM new_bars
    GROUP BY symbol
)
SELECT *, (SELECT count(*) FROM on_main m WHERE m.symbol = audit.symbol) + if(published, staged_rows, 0) AS main_rows
FROM audit
"""

PROMOTE_BRANCH_SQL = f"""
WITH RECURSIVE {history}, gate AS ({_promotion_gate_sql(_ref_commits_sql("dev"), _ref_commits_sql("main"))})
SELECT commit_id, {quote_columns}, false AS promoted FROM on_main
UNION ALL
SELECT commit_id, {quote_columns}, true FROM shown
WHERE ref_name = 'dev' AND commit_id NOT IN ({_ref_commits_sql("main")}) AND (SELECT outcome FROM gate) = 'promoted'
"""

STAGED_PROMOTION_SQL = f"""
WITH RECURSIVE {history}, first_stage AS ({_promotion_gate_sql(_ref_commits_sql("dev"), _ref_commits_sql("staging"))}
), staging AS (
    {_ref_commits_sql("staging")} OR (ref_name = 'dev' AND (SELECT outcome FROM first_stage) = 'promoted')
), second_stage AS (
    SELECT * REPLACE (
        if((SELECT outcome FROM first_stage) IN ('failed_check', 'conflict'), 'blocked', outcome) AS outcome)
    FROM ({_promotion_gate_sql("FROM staging", _ref_commits_sql("prod"))})
), prod AS (
    {_ref_commits_sql("prod")} UNION FROM staging WHERE (SELECT outcome FROM second_stage) = 'promoted'
)
SELECT 1 AS stage, 'dev' AS source_ref, 'staging' AS target_ref, *,
       (SELECT count(*) FROM versioned_prices SEMI JOIN staging USING (commit_id)) AS target_rows
FROM first_stage
UNION ALL
SELECT 2, 'staging', 'prod', *, (SELECT count(*) FROM versioned_prices SEMI JOIN prod USING (commit_id))
FROM second_stage
"""

_branch_conflict_ctes = f"""{history},
branches AS (
    SELECT ref_name AS branch FROM live WHERE kind = 'branch' AND ref_name <> 'main'
), sides AS (
    SELECT branch, commit_id,
           CASE WHEN count(*) = 2 THEN 'base' WHEN min(ref_name) = 'main' THEN 'main' ELSE 'branch' END AS side
    FROM branches JOIN ref_lineage ON ref_name IN (branch, 'main')
    GROUP BY branch, commit_id
), side_rows AS (
    SELECT * REPLACE ({nan_to_null_columns}) FROM sides JOIN versioned_prices USING (commit_id)
), side_bars AS MATERIALIZED (
    SELECT *, struct_pack({measure_columns}) AS measures FROM side_rows
    QUALIFY row_number() OVER (PARTITION BY branch, side, symbol, trade_date ORDER BY commit_id DESC) = 1
), conflicts AS (
    SELECT branch, symbol, trade_date, b.commit_id AS branch_commit_id, m.commit_id AS main_commit_id,
           s.close AS base_close, b.close AS branch_close, m.close AS main_close,
           b.measures IS NOT DISTINCT FROM m.measures AS same_values
    FROM (FROM side_bars WHERE side = 'branch') b
    JOIN (FROM side_bars WHERE side = 'main') m USING (branch, symbol, trade_date)
    LEFT JOIN (FROM side_bars WHERE side = 'base') s USING (branch, symbol, trade_date)
)"""

MERGE_CONFLICT_KEYS_SQL = (
    f"WITH RECURSIVE {_branch_conflict_ctes} SELECT * FROM conflicts"
)

PROMOTION_GATE_REPORT_SQL = f"""
WITH RECURSIVE {_branch_conflict_ctes}, counts AS (
    SELECT branch, count(commit_id) AS new_rows, count(*) FILTER (low > high) AS failed_rows,
           (SELECT count(*) FROM conflicts c WHERE c.branch = branches.branch) AS conflict_keys
    FROM branches LEFT JOIN (FROM side_rows WHERE side = 'branch') USING (branch)
    GROUP BY branch
)
SELECT *, CASE WHEN new_rows = 0 THEN 'up_to_date' WHEN failed_rows > 0 THEN 'failed_check'
               WHEN conflict_keys > 0 THEN 'conflict' ELSE 'ready' END AS verdict
FROM counts
"""

VERSION_DIFF_SQL = f"""
WITH RECURSIVE {history}, bars AS (
    SELECT * REPLACE ({nan_to_null_columns}) FROM current_bars
), compared AS (
    SELECT symbol, trade_date,
           CASE WHEN o.commit_id IS NULL THEN 'added' WHEN n.commit_id IS NULL THEN 'removed'
                ELSE 'changed' END AS change,
           CASE WHEN change = 'changed' THEN concat_ws(',',
               if(o.open IS DISTINCT FROM n.open, 'open', NULL), if(o.high IS DISTINCT FROM n.high, 'high', NULL),
               if(o.low IS DISTINCT FROM n.low, 'low', NULL), if(o.close IS DISTINCT FROM n.close, 'close', NULL),
               if(o.adj_close IS DISTINCT FROM n.adj_close, 'adj_close', NULL),
               if(o.volume IS DISTINCT FROM n.volume, 'volume', NULL)) END AS changed_columns,
           o.close AS old_close, n.close AS new_close, o.volume AS old_volume, n.volume AS new_volume
    FROM (FROM bars WHERE ref_name = 'main') o FULL JOIN (FROM bars WHERE ref_name = 'dev') n
    USING (symbol, trade_date)
)
SELECT * FROM compared WHERE changed_columns IS DISTINCT FROM ''
"""

CHANGES_BETWEEN_TAGS_SQL = f"""
WITH RECURSIVE {history}, changed AS (
    SELECT commit_id, if(min(ref_name) = 'eom_2025_09', 'insert', 'delete') AS change
    FROM ref_lineage
    WHERE ref_name IN ('eom_2025_07', 'eom_2025_09')
    GROUP BY commit_id
    HAVING count(*) = 1
)
SELECT change, commit_id, {quote_columns} FROM changed JOIN versioned_prices USING (commit_id)
"""

REF_MOVE_AUDIT_SQL = f"""
WITH RECURSIVE {history}, moves AS (
    SELECT seq, ref_name, lag(commit_id) OVER (PARTITION BY ref_name ORDER BY seq) AS old_commit_id,
           commit_id AS new_commit_id
    FROM catalog_refs
), seen AS (
    SELECT seq, commit_id, o.head IS NOT NULL AS by_old, n.head IS NOT NULL AS by_new
    FROM (FROM moves JOIN lineage ON head = old_commit_id) o
    FULL JOIN (FROM moves JOIN lineage ON head = new_commit_id) n USING (seq, commit_id)
)
SELECT seq, ref_name, old_commit_id, new_commit_id,
       CASE WHEN new_commit_id IS NULL THEN 'delete'
            WHEN old_commit_id IS NULL THEN 'create'
            WHEN old_commit_id = new_commit_id THEN 'stay'
            WHEN bool_or(by_new AND commit_id = old_commit_id) THEN 'forward'
            WHEN bool_or(by_old AND commit_id = new_commit_id) THEN 'rollback'
            ELSE 'jump' END AS move,
       coalesce(sum(size) FILTER (NOT by_old), 0)::BIGINT AS rows_gained,
       coalesce(sum(size) FILTER (NOT by_new), 0)::BIGINT AS rows_lost
FROM moves LEFT JOIN seen USING (seq) LEFT JOIN sizes USING (commit_id)
GROUP BY seq, ref_name, old_commit_id, new_commit_id
"""

COMMIT_LINEAGE_TOTALS_SQL = f"""
WITH RECURSIVE {history}, walks AS (
    SELECT commit_id, 0::BIGINT AS steps FROM catalog_commits ANTI JOIN edges USING (commit_id)
    UNION
    SELECT e.commit_id, steps + 1 FROM walks w JOIN edges e ON e.parent = w.commit_id
    WHERE steps < (SELECT count(*) FROM catalog_commits)
)
SELECT head AS commit_id, count(DISTINCT lineage.commit_id) AS lineage_size,
       (SELECT min(steps) FROM walks WHERE walks.commit_id = head) AS steps_to_root,
       count(symbol) AS visible_rows,
       count(DISTINCT (symbol, trade_date)) FILTER (symbol IS NOT NULL) AS visible_keys
FROM lineage LEFT JOIN versioned_prices USING (commit_id)
GROUP BY head
"""

BRANCH_MERGE_BASES_SQL = f"""
WITH RECURSIVE {history}, pairs AS (
    SELECT a.ref_name AS branch_a, b.ref_name AS branch_b
    FROM live a JOIN live b ON a.ref_name < b.ref_name AND a.kind = 'branch' AND b.kind = 'branch'
), members AS (
    SELECT branch_a, branch_b, commit_id, bool_or(ref_name = branch_a) AS on_a, bool_or(ref_name = branch_b) AS on_b
    FROM pairs JOIN ref_lineage ON ref_name IN (branch_a, branch_b)
    GROUP BY branch_a, branch_b, commit_id
), covered AS (
    SELECT DISTINCT branch_a, branch_b, parent AS commit_id, true AS is_parent
    FROM members JOIN edges USING (commit_id)
    WHERE on_a AND on_b
)
SELECT branch_a, branch_b,
       count(*) FILTER (on_a AND on_b AND is_parent IS NULL) AS base_count,
       max(commit_id) FILTER (on_a AND on_b AND is_parent IS NULL) AS base_commit_id,
       count(*) FILTER (NOT on_b) AS commits_only_a, count(*) FILTER (NOT on_a) AS commits_only_b,
       coalesce(sum(size) FILTER (NOT on_b), 0)::BIGINT AS rows_only_a,
       coalesce(sum(size) FILTER (NOT on_a), 0)::BIGINT AS rows_only_b
FROM pairs LEFT JOIN members USING (branch_a, branch_b)
LEFT JOIN covered USING (branch_a, branch_b, commit_id) LEFT JOIN sizes USING (commit_id)
GROUP BY branch_a, branch_b
"""

METRICS_BY_TAG_SQL = f"""
WITH RECURSIVE {history}, writers AS (
    SELECT ref_name, symbol, trade_date, count(DISTINCT commit_id) AS writers FROM shown GROUP BY ALL
)
SELECT ref_name AS tag, date_trunc('month', trade_date)::DATE AS month_start, count(*) AS bars,
       count(DISTINCT symbol) AS symbols, count(*) FILTER (writers > 1) AS restated_bars,
       sum(volume)::BIGINT AS total_volume,
       coalesce(sum(close * volume) FILTER (isfinite(close) AND close > 0 AND volume > 0), 0) AS turnover
FROM current_bars JOIN writers USING (ref_name, symbol, trade_date)
WHERE kind = 'tag'
GROUP BY ALL
"""

QUALITY_BY_REF_SQL = f"""
WITH RECURSIVE {history}, counted AS (
    SELECT ref_name, count(*) AS shown_rows, {rule_counts},
           count(*) FILTER (isodow(trade_date) > 5) AS weekend_rows,
           count(*) - count(DISTINCT (symbol, trade_date)) AS surplus_rows
    FROM (SELECT * REPLACE ({nan_to_null_columns}) FROM shown)
    GROUP BY ref_name
)
SELECT *, incomplete_rows + non_positive_rows + inverted_rows + out_of_range_rows + negative_volume_rows
          + weekend_rows + surplus_rows = 0 AS passed
FROM (SELECT ref_name, head AS commit_id, coalesce(COLUMNS('_rows$'), 0) FROM live LEFT JOIN counted USING (ref_name))
"""

BAR_PROVENANCE_SQL = f"""
WITH RECURSIVE {history}, writers AS (
    SELECT symbol, trade_date, min(commit_id) AS first_commit_id, count(DISTINCT commit_id) - 1 AS restatements
    FROM on_main
    GROUP BY ALL
)
SELECT symbol, trade_date, close, commit_id, first_commit_id, restatements, committed_at, author
FROM current_bars JOIN writers USING (symbol, trade_date) JOIN catalog_commits USING (commit_id)
WHERE ref_name = 'main'
"""

EXPIRE_UNREACHABLE_DATA_SQL = f"""
WITH RECURSIVE {history}, recent AS (
    SELECT commit_id AS head FROM catalog_refs
    QUALIFY lead(moved_at) OVER (PARTITION BY ref_name ORDER BY seq) > '2025-10-01'
), states AS (
    SELECT commit_id, coalesce(size, 0) AS rows_before,
           CASE WHEN committed_at IS NULL THEN 'uncommitted'
                WHEN commit_id IN (SELECT commit_id FROM ref_lineage) THEN 'live'
                WHEN commit_id IN (SELECT commit_id FROM recent JOIN lineage USING (head)) THEN 'retained'
                ELSE 'expired' END AS state
    FROM catalog_commits FULL JOIN sizes USING (commit_id)
)
SELECT commit_id, state, rows_before, if(state IN ('live', 'retained'), rows_before, 0) AS rows_after
FROM states
"""

FAILED_WRITE_RECOVERY_SQL = f"""
WITH RECURSIVE {history}
SELECT {quote_columns}, commit_id AS failed_commit_id
FROM versioned_prices ANTI JOIN catalog_commits USING (commit_id) ANTI JOIN on_main USING (symbol, trade_date)
QUALIFY row_number() OVER (PARTITION BY symbol, trade_date ORDER BY commit_id DESC) = 1
"""

MIGRATE_TO_VERSIONED_SQL = f"""
SELECT dense_rank() OVER (ORDER BY loaded_at) AS commit_id, commit_id AS version_no, loaded_at AS committed_at,
       {quote_columns}
FROM stock_prices
"""

INCREMENTAL_SUMMARY_REFRESH_SQL = f"""
WITH RECURSIVE {history}, summaries AS (
    SELECT ref_name, symbol, date_trunc('month', trade_date)::DATE AS month_start,
           struct_pack(bars := count(*), high := max(high), low := min(low), close := arg_max(close, trade_date),
                       volume := sum(volume)::BIGINT) AS figures
    FROM (SELECT * REPLACE ({nan_to_null_columns}) FROM current_bars)
    GROUP BY ALL
)
SELECT symbol, month_start, unnest(later.figures),
       CASE WHEN earlier.figures IS NULL THEN 'inserted'
            WHEN earlier.figures IS DISTINCT FROM later.figures THEN 'updated' ELSE 'kept' END AS action
FROM (FROM summaries WHERE ref_name = 'main') later
LEFT JOIN (FROM summaries WHERE ref_name = 'eom_2025_07') earlier USING (symbol, month_start)
"""

_is_valid = f"list_count([{measure_columns}]) = 6 AND low <= high"

BRANCH_ROW_DELETE_SQL = f"""
WITH RECURSIVE {history}, {feed}, faulty AS (
    SELECT symbol, trade_date, true AS is_faulty FROM (SELECT * REPLACE ({nan_to_null_columns}) FROM current_bars)
    WHERE ref_name = 'main' AND NOT ({_is_valid})
)
SELECT if(is_faulty, 'deleted', 'kept') AS state, {quote_columns}
FROM on_main LEFT JOIN faulty USING (symbol, trade_date)
UNION ALL
SELECT 'reloaded', {quote_columns} FROM final_bars SEMI JOIN faulty USING (symbol, trade_date) WHERE {_is_valid}
"""
