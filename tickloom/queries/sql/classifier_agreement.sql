WITH cells AS (
    SELECT true_score, unnest([-1, 0, 1]) AS baseline_score
    FROM (SELECT unnest([-1, 0, 1]) AS true_score)
)
SELECT true_score, baseline_score AS predicted_score, count(id) AS articles,
       count(id) / nullif(sum(count(id)) OVER (PARTITION BY true_score), 0) AS share
FROM cells LEFT JOIN {labelled_articles} USING (true_score, baseline_score)
GROUP BY true_score, baseline_score
