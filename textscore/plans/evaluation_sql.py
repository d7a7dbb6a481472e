"""DuckDB SQL equivalents of the queries in ``evaluation``."""

from textscore.plans.shared_sql import SHARED_CTES, class_scores_sql, predicted

_EVALUATION_CTES = f"""{SHARED_CTES},
judgeable AS (FROM validation WHERE target IN (FROM current_labels)),
judged AS (SELECT *, (target = predicted)::INT AS correct FROM {predicted("judgeable")}),
roles AS (
    SELECT entity, target AS label, 1 AS as_target, 0 AS as_prediction, correct FROM judged
    UNION ALL SELECT entity, predicted, 0, 1, 0 FROM judged),
per_label AS (
    SELECT label, coalesce(sum(correct) / nullif(sum(as_prediction), 0), 0) AS "precision",
           coalesce(sum(correct) / nullif(sum(as_target), 0), 0) AS recall, 2 * sum(correct) / count(*) AS f1,
           sum(as_target)::BIGINT AS support
    FROM roles GROUP BY label)"""

EVALUATE_SAVED_MODEL = f"""{_EVALUATION_CTES}
SELECT count(*) AS n_rows, (SELECT count(*) FROM validation) - count(*) AS n_unseen, avg(correct) AS accuracy,
       (SELECT weighted_avg(f1, support) FROM per_label) AS weighted_f1
FROM judged"""

CLASSIFICATION_REPORT = f"""{_EVALUATION_CTES}
FROM (
    SELECT 'class' AS kind, * FROM per_label
    UNION ALL SELECT 'accuracy', NULL, NULL, NULL, avg(correct), count(*) FROM judged
    UNION ALL SELECT 'macro avg', NULL, avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT FROM per_label
    UNION ALL SELECT 'weighted avg', NULL, weighted_avg("precision", support), weighted_avg(recall, support),
                     weighted_avg(f1, support), sum(support)::BIGINT FROM per_label)
WHERE f1 IS NOT NULL"""

CONFUSION_MATRIX = f"""{_EVALUATION_CTES},
cells AS (SELECT label AS target, unnest((SELECT list(label) FROM current_labels)) AS predicted FROM current_labels)
SELECT target, predicted, count(correct) AS n_rows,
       count(correct) / nullif(sum(count(correct)) OVER (PARTITION BY target), 0) AS share_of_target
FROM cells LEFT JOIN judged USING (target, predicted) GROUP BY target, predicted"""

METRICS_BY_ENTITY = f"""{_EVALUATION_CTES}
SELECT entity, sum(support)::BIGINT AS n_rows, sum(n_correct) / n_rows AS accuracy,
       sum(support * 2 * n_correct / (support + n_predicted)) / n_rows AS weighted_f1,
       sum(mood * support) / n_rows AS true_net, sum(mood * n_predicted) / n_rows AS predicted_net
FROM (
    SELECT entity, CASE label WHEN 'Positive' THEN 1 WHEN 'Negative' THEN -1 ELSE 0 END AS mood,
           sum(as_target) AS support, sum(as_prediction) AS n_predicted, sum(correct) AS n_correct
    FROM roles GROUP BY entity, label)
GROUP BY entity"""

CONFIDENCE_RELIABILITY = f"""{_EVALUATION_CTES},
binned AS (SELECT *, least(floor(confidence * 20), 19)::INT AS bin_no FROM judged)
SELECT bin_no, count(*) AS n_rows, avg(confidence) AS mean_score, avg(correct) AS accuracy,
       (SELECT avg((above.bin_no >= binned.bin_no)::INT) FROM binned above) AS coverage_from_here,
       (SELECT avg(above.correct) FROM binned above WHERE above.bin_no >= binned.bin_no) AS accuracy_from_here
FROM binned GROUP BY bin_no"""

ROC_AUC_BY_LABEL = f"""{_EVALUATION_CTES},
ranked AS (
    SELECT label, target = label AS is_own, round(probability, 6) AS level,
           rank() OVER (PARTITION BY label ORDER BY level)
               + (count(*) OVER (PARTITION BY label, level) - 1) / 2 AS mid_rank
    FROM judgeable JOIN {class_scores_sql("judgeable")} USING (text) WHERE model_version = (FROM current_version))
SELECT label, count(*) FILTER (is_own) AS n_own, count(*) FILTER (NOT is_own) AS n_other,
       (sum(mid_rank) FILTER (is_own) - n_own * (n_own + 1) / 2) / nullif(n_own * n_other, 0) AS auc
FROM current_labels LEFT JOIN ranked USING (label) GROUP BY label"""

COMPARE_MODEL_VERSIONS = f"""{_EVALUATION_CTES},
answers AS (
    SELECT model_version, target, CASE predicted WHEN 'Irrelevant' THEN 'Neutral' ELSE predicted END AS this,
           arg_max(this, model_version) OVER (PARTITION BY text) AS newest
    FROM {predicted("judgeable", version="model_version")})
SELECT model_version, count(target) AS n_rows, avg((this = target)::INT) AS accuracy,
       count(*) FILTER (this <> newest) AS n_disagree,
       count(*) FILTER (this = target AND newest <> target) AS n_only_this,
       count(*) FILTER (this <> target AND newest = target) AS n_only_current
FROM (SELECT DISTINCT model_version FROM model_classes) LEFT JOIN answers USING (model_version)
GROUP BY model_version"""

MOST_CONFIDENT_ERRORS = f"""{_EVALUATION_CTES}
SELECT target, predicted,
       row_number() OVER (PARTITION BY target, predicted ORDER BY round(confidence, 6) DESC, id NULLS LAST, text)::INT
           AS rank_no,
       id, text, confidence AS score
FROM judged WHERE correct = 0 QUALIFY rank_no <= 20"""
