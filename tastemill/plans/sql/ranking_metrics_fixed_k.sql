SELECT k, count(user_id) AS n_users, avg(hits / k) AS precision_at_k, avg(hits / n_relevant) AS recall_at_k
FROM (SELECT unnest([5, 10]) AS k)
LEFT JOIN (SELECT * FROM hits_per_user WHERE setting = 1 AND n_relevant > 0) USING (k)
GROUP BY k
