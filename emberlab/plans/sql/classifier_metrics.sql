WITH scored AS {credit_utilisation},
area AS (
    SELECT avg((sign(p.score - n.score) + 1) / 2) AS raw FROM scored p, scored n WHERE p.positive AND NOT n.positive
), counts AS (
    SELECT avg(-ln(greatest(if(positive, score, 1 - score), 1e-15))) AS log_loss,
           count(*) FILTER (positive AND score > 0.5) AS tp, count(*) FILTER (NOT positive AND score <= 0.5) AS tn,
           count(*) FILTER (NOT positive AND score > 0.5) AS fp, count(*) FILTER (positive AND score <= 0.5) AS fn
    FROM scored
)
SELECT greatest(raw, 1 - raw) AS auc, counts.*, (tp + tn) / nullif(tp + tn + fp + fn, 0) AS accuracy,
       tp / nullif(tp + fp, 0) AS "precision", tp / nullif(tp + fn, 0) AS recall,
       2 * "precision" * recall / nullif("precision" + recall, 0) AS f1
FROM area, counts
