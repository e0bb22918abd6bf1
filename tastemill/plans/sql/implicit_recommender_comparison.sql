SELECT algorithm, count(listener_id) AS n_listeners, avg(precision_at_10) AS precision_at_10,
       avg(recall_at_10) AS recall_at_10, avg(novelty) AS novelty, avg(diversity) AS diversity,
       avg(serendipity) AS serendipity
FROM (SELECT unnest(['popularity', 'user_based', 'item_based']) AS algorithm)
LEFT JOIN list_scores ON method = algorithm
GROUP BY algorithm
