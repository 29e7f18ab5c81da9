"""DuckDB SQL equivalents of the exploratory risk reports."""

from loanloom.plans import common_sql as sql

_LABELLED = f"""(
    SELECT * REPLACE (coalesce(code_gender, 'XNA') AS code_gender)
    FROM {sql.deduplicate('application_train', 'sk_id_curr')} WHERE target IN (0, 1))"""

_CLEAN_CELLS = f"""
    WITH cleaned AS {sql.CLEAN_TRAIN},
    clean_cells AS (
        SELECT c.*, target, branch_code, name_contract_type
        FROM {sql.cells('cleaned')} c JOIN cleaned USING (row_id)),
    labelled AS (
        SELECT *, 10 * (rank() OVER (PARTITION BY column_name ORDER BY number) - 1)
                      // count(*) OVER (PARTITION BY column_name) AS tenth
        FROM clean_cells
        WHERE target IN (0, 1) AND column_name NOT IN ('sk_id_curr', 'officer_note'))"""

DEFAULT_RATE_BY_CATEGORY = f"""
    WITH labelled AS {_LABELLED}
    SELECT column_name, text AS category, {sql.DEFAULT_RATE},
           default_rate / (SELECT nullif(avg(target), 0) FROM labelled) AS lift
    FROM {sql.cells('labelled')} JOIN labelled USING (row_id)
    WHERE data_type = 'varchar' AND column_name <> 'officer_note' GROUP BY 1, 2"""

_DIMENSIONS = "name_contract_type, code_gender, name_income_type, name_education_type"

DEFAULT_RATE_CUBE = f"""
    SELECT grouping({_DIMENSIONS}) AS rolled_up, {_DIMENSIONS}, {sql.DEFAULT_RATE}
    FROM {_LABELLED} GROUP BY CUBE ({_DIMENSIONS}) HAVING count(*) > 0"""

DEFAULT_RATE_BY_DECILE = f"""{_CLEAN_CELLS}
    SELECT column_name, tenth + 1 AS decile, min(number) AS min_value, max(number) AS max_value,
           {sql.DEFAULT_RATE}
    FROM labelled
    WHERE column_name IN {(*sql.AMOUNT_COLUMNS, 'days_employed', 'days_birth')}
          OR starts_with(column_name, 'ext_score_')
    GROUP BY 1, 2"""

RISK_DRIVER_STRENGTH = f"""{_CLEAN_CELLS},
    bins AS (
        SELECT column_name, sum(target)::DOUBLE + 0.5 AS bad, sum(1 - target)::DOUBLE + 0.5 AS good
        FROM labelled WHERE column_name NOT IN ('target', 'flag_unemployed')
        GROUP BY column_name, text, tenth)
    SELECT column_name, count(*) AS n_bins, sum((g - b) * ln(g / b)) AS information_value
    FROM (SELECT column_name, bad / sum(bad) OVER w AS b, good / sum(good) OVER w AS g
          FROM bins WINDOW w AS (PARTITION BY column_name))
    GROUP BY column_name"""

TRAIN_TEST_DRIFT = f"""
    WITH binned AS (
        SELECT *, count(number) FILTER (table_name = 'train') OVER (
                      PARTITION BY column_name ORDER BY number
                      RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP) AS below,
               count(number) FILTER (table_name = 'train') OVER (PARTITION BY column_name) AS n
        FROM {sql.unpivot_tables({'train': 'application_train', 'test': 'application_test'})}
        WHERE column_name NOT IN ('sk_id_curr', 'target', 'officer_note')
              AND EXISTS (FROM application_train) AND EXISTS (FROM application_test)),
    shares AS (
        SELECT column_name, is_null,
               count(*) FILTER (table_name = 'train') / (SELECT count(*) FROM application_train)
                   AS in_train,
               count(*) FILTER (table_name = 'test') / (SELECT count(*) FROM application_test)
                   AS in_test
        FROM binned GROUP BY column_name, is_null, text, least(9, 10 * below // greatest(n, 1)))
    SELECT column_name, count(*) AS n_bins, sum((b - a) * ln(b / a)) AS psi,
           sum(IF(is_null, in_train, 0)) AS train_missing,
           sum(IF(is_null, in_test, 0)) AS test_missing
    FROM (SELECT *, greatest(in_train, 0.0001) AS a, greatest(in_test, 0.0001) AS b FROM shares)
    GROUP BY column_name"""

CORRELATION_MATRIX = f"""{_CLEAN_CELLS},
    numbers AS (FROM labelled WHERE data_type <> 'varchar')
    SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS n_rows,
           IF(min(a.number) < max(a.number) AND min(b.number) < max(b.number),
              corr(a.number, b.number), NULL) AS correlation
    FROM numbers a JOIN numbers b ON a.row_id = b.row_id AND a.column_name < b.column_name
    GROUP BY 1, 2"""

AMOUNT_HISTOGRAMS = f"""{_CLEAN_CELLS},
    amounts AS (
        SELECT *, min(number) OVER w AS lo, max(number) OVER w AS hi,
               IF(hi = lo, 0, least(19, floor(20 * (number - lo) / (hi - lo))))::BIGINT AS bin_no
        FROM clean_cells WHERE column_name IN {sql.AMOUNT_COLUMNS}
        WINDOW w AS (PARTITION BY column_name)),
    bars AS (
        SELECT *, unnest(range(20)) AS bin_no
        FROM (SELECT DISTINCT column_name, lo, hi FROM amounts))
    SELECT column_name, bin_no, lo + bin_no * (hi - lo) / 20 AS bin_start,
           count(row_id) AS n_applicants, count(*) FILTER (target = 1) AS n_defaults
    FROM bars LEFT JOIN amounts USING (column_name, bin_no, lo, hi) GROUP BY ALL"""

BRANCH_AMOUNT_QUARTILES = f"""{_CLEAN_CELLS}
    SELECT branch_code, name_contract_type, column_name, count(*) AS n_applicants,
           quantile_cont(number, 0.25) AS q1, median(number) AS median_value,
           quantile_cont(number, 0.75) AS q3
    FROM clean_cells WHERE column_name IN {sql.AMOUNT_COLUMNS} GROUP BY ALL"""

SCORE_DISCRIMINATION = "FROM " + sql.union(
    f"""WITH scored AS (SELECT {c} AS score, target FROM {_LABELLED} WHERE NOT isnan({c})),
        curve AS (
            SELECT sum(target) OVER (ORDER BY score) / nullif(sum(target) OVER (), 0)
                   - sum(1 - target) OVER (ORDER BY score) / nullif(sum(1 - target) OVER (), 0)
                       AS gap
            FROM scored)
        SELECT '{c}' AS column_name, count(*) FILTER (target = 1) AS n_defaults,
               count(*) FILTER (target = 0) AS n_others,
               (SELECT avg((1 + sign(good.score - bad.score)) / 2) FROM scored bad, scored good
                WHERE bad.target = 1 AND good.target = 0) AS auc,
               (SELECT max(abs(gap)) FROM curve) AS ks
        FROM scored"""
    for c in ("ext_score_1", "ext_score_2", "ext_score_3")
)
