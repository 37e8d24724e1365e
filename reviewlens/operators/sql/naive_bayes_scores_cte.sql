-- Fits TF-IDF + multinomial naive Bayes (smoothing 1, 10,000 hashed features,
-- minimum document frequency 10) on `train_docs(doc_key, label, t)` and
-- scores `score_docs(doc_key, t)`; t is lower-cased text.  Defines
-- `scores(doc_key, prediction, p_helpful)`: prediction is 1.0 when the
-- class-1 log score is larger, p_helpful the softmax probability of class 1.
-- The token and feature-hash CTE text is spliced in where the two placeholders stand.
docs AS (
  SELECT doc_key AS review_id, label, t FROM train_docs
  UNION ALL
  SELECT doc_key, -1, t FROM score_docs
),
{tokens},
terms AS (SELECT DISTINCT unnest(filtered) AS term FROM filtered),
{hash},
tf AS (
  SELECT review_id, label, feature, count(*) AS tf
  FROM (SELECT review_id, label, unnest(filtered) AS term FROM filtered) JOIN hashed USING (term)
  GROUP BY review_id, label, feature
),
n_train AS (SELECT count(*) AS n FROM docs WHERE label >= 0),
idf AS (
  SELECT feature,
         CASE WHEN count(*) >= 10 THEN ln(((SELECT n FROM n_train) + 1.0) / (count(*) + 1.0))
              ELSE 0.0 END AS idf
  FROM tf WHERE label >= 0 GROUP BY feature
),
w AS (
  SELECT label, feature, sum(tf * idf) AS w FROM tf JOIN idf USING (feature)
  WHERE label >= 0 GROUP BY label, feature
),
classes AS (SELECT label, count(*) AS n_c FROM docs WHERE label >= 0 GROUP BY label),
totals AS (
  SELECT c.label, c.n_c, coalesce(sum(w.w), 0.0) AS s_c
  FROM classes c LEFT JOIN w ON w.label = c.label GROUP BY c.label, c.n_c
),
priors AS (
  SELECT label, ln((n_c + 1.0) / ((SELECT sum(n_c) FROM classes) + (SELECT count(*) FROM classes)))
           AS prior
  FROM totals
),
theta AS (
  SELECT t.label, w.feature, ln((w.w + 1.0) / (t.s_c + 10000.0)) AS log_prob
  FROM totals t JOIN w ON w.label = t.label
),
theta_unseen AS (SELECT label, ln(1.0 / (s_c + 10000.0)) AS log_prob FROM totals),
score_x AS (
  SELECT s.review_id, s.feature, s.tf * coalesce(i.idf, 0.0) AS x
  FROM tf s LEFT JOIN idf i USING (feature) WHERE s.label = -1
),
raw AS (
  SELECT d.review_id, p.label,
         p.prior + coalesce(sum(x.x * coalesce(th.log_prob, u.log_prob)), 0.0) AS raw
  FROM (SELECT DISTINCT review_id FROM docs WHERE label = -1) d
  CROSS JOIN priors p
  JOIN theta_unseen u ON u.label = p.label
  LEFT JOIN score_x x ON x.review_id = d.review_id
  LEFT JOIN theta th ON th.label = p.label AND th.feature = x.feature
  GROUP BY d.review_id, p.label, p.prior
),
scores AS (
  SELECT r0.review_id AS doc_key,
         CASE WHEN r1.raw > r0.raw THEN 1.0 ELSE 0.0 END AS prediction,
         1.0 / (1.0 + exp(r0.raw - r1.raw)) AS p_helpful
  FROM raw r0 JOIN raw r1 ON r0.review_id = r1.review_id AND r0.label = 0 AND r1.label = 1
)
