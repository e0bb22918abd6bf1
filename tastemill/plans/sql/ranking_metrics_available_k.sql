SELECT k, count(user_id) AS n_users, count(*) FILTER (n_relevant > 0) AS n_recall_users,
       avg(hits / least(k, n_rated)) AS precision_at_k, avg(hits / nullif(n_relevant, 0)) AS recall_at_k,
       2 * precision_at_k * recall_at_k / if(recall_at_k = 0, 1, precision_at_k + recall_at_k) AS f1_at_k
FROM (SELECT unnest([5, 10, 20]) AS k) LEFT JOIN (SELECT * FROM hits_per_user WHERE setting = 1) USING (k)
GROUP BY k
