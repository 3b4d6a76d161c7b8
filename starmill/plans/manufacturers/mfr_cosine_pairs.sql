SELECT a.base_name AS name_a, b.base_name AS name_b, sum(a.weight * b.weight) AS cosine
FROM mfr_name_tfidf a
JOIN mfr_name_tfidf b USING (gram)
WHERE (length(a.base_name), a.base_name) < (length(b.base_name), b.base_name)
GROUP BY ALL
HAVING round(cosine, 12) > 0.80
