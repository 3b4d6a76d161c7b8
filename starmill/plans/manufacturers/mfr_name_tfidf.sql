WITH names AS (
    SELECT DISTINCT base_name FROM mfr_base_names
), words AS (
    SELECT base_name, ' ' || unnest(string_split(lower(base_name), ' ')) || ' ' AS word FROM names WHERE base_name <> ''
), terms AS (
    SELECT base_name, gram, count(*) AS term_count, count(*) OVER (PARTITION BY gram) AS name_count
    FROM (
        SELECT base_name, unnest(flatten([[substr(word, i, n) FOR i IN range(1, length(word) - n + 2)]
                   FOR n IN [2, 3, 4]])) AS gram
        FROM words
    )
    GROUP BY base_name, gram
), scores AS (
    SELECT *, term_count * (ln((1 + (SELECT count(*) FROM names)) / (1 + name_count)) + 1) AS score FROM terms
)
SELECT * EXCLUDE (score), score / sqrt(sum(score * score) OVER (PARTITION BY base_name)) AS weight FROM scores
