"""DuckDB reference queries for the review plans with exact results."""

from tabulark.functions.text import STOP_WORDS

_CLEANED = rf"""
SELECT review_id, review_text, rating, movie,
       CASE WHEN rating >= 7 THEN 1 WHEN rating <= 4 THEN 0 END AS label,
       if(md5('42:' || review_id) < '4d', 'test', 'train') AS split,
       replace(replace(replace(coalesce(review_text, ''),
           'won''t', 'would not'), 'can''t', 'can not'), 'n''t', ' not') AS spelled_out,
       regexp_replace(regexp_replace(spelled_out, '[^\pL\pN_]+', ' ', 'g'), 'http[^ ]+', '', 'g')
           AS stripped,
       [w FOR w IN string_split(lower(stripped), ' ')
          IF regexp_full_match(w, '\pL+') AND w NOT IN {STOP_WORDS}] AS words,
       [w FOR w IN words IF length(w) > 1] AS long_words,
       coalesce(array_to_string(words, ' '), '') AS clean_text
FROM movie_reviews"""

_LEMMATISED = rf"""
WITH lexicon AS (
    SELECT fields[1] AS word, first(fields[2] ORDER BY length(fields[2]), fields[2]) AS lemma
    FROM (
        SELECT regexp_extract_all(
            unnest(regexp_split_to_array(decode(file_bytes), '\r?\n')), '[^ ]+') AS fields
        FROM landing_files WHERE file_path = 'lexicon/nouns.txt'
    ) WHERE len(fields) = 2 GROUP BY word
), cleaned AS ({_CLEANED}), replaced AS (
    SELECT review_id, list(coalesce(lemma, word) ORDER BY place) AS new_words,
           count(*) FILTER (lemma <> word) AS changed
    FROM (SELECT review_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
          FROM cleaned)
    LEFT JOIN lexicon USING (word) GROUP BY review_id
)
SELECT *, coalesce(new_words, []) AS lemmas FROM cleaned LEFT JOIN replaced USING (review_id)"""

_NGRAMS = """
SELECT review_id, split, label, {n} AS n,
       unnest([array_to_string({tokens}[i:i + {n} - 1], ' ')
               FOR i IN range(1, len({tokens}) - {n} + 2)]) AS term
FROM reviews WHERE label IS NOT NULL"""

REVIEW_CLEAN_TEXT = f"SELECT review_id, clean_text, label FROM ({_CLEANED})"

REVIEW_LEMMAS = f"""
SELECT review_id, coalesce(array_to_string(lemmas, ' '), '') AS lemma_text,
       len(words)::INT AS n_words, coalesce(changed, 0)::INT AS n_changed
FROM ({_LEMMATISED})"""

REVIEW_PHRASE_SEARCH = f"""
SELECT review_id, if(label = 1, 'positive_with_negation', 'negative_with_praise') AS finding,
       rating, movie
FROM ({_CLEANED})
WHERE label = 1 AND regexp_matches(review_text, 'not like| not want| not big fan')
   OR label = 0 AND regexp_matches(clean_text, 'good|great')"""

_LENGTHS = f"""
SELECT * FROM (
    SELECT label, unnest(['characters', 'words', 'word_length']) AS measure,
           unnest([length(clean_text), len(words), list_avg([length(w) FOR w IN words])]) AS value
    FROM ({_CLEANED})
) WHERE label IS NOT NULL AND value IS NOT NULL"""

REVIEW_TEXT_STATS = f"""
SELECT label, measure, count(*) AS n, avg(value) AS mean, min(value) AS min,
       quantile_cont(value, 0.5) AS median, max(value) AS max
FROM ({_LENGTHS}) GROUP BY ALL"""

REVIEW_WORD_WEIGHTS = f"""
SELECT label, word, count(*) AS occurrences,
       count(*) / max(count(*)) OVER (PARTITION BY label) AS weight
FROM (SELECT label, unnest(words) AS word FROM ({_CLEANED}))
WHERE label IS NOT NULL GROUP BY label, word"""

REVIEW_TOP_NGRAMS = f"""
WITH reviews AS MATERIALIZED ({_CLEANED})
SELECT label, n,
       row_number() OVER (PARTITION BY label, n ORDER BY count(*) DESC, term)::INT AS rank,
       term AS ngram, count(*) AS occurrences
FROM ({" UNION ALL ".join(_NGRAMS.format(n=n, tokens="long_words") for n in range(1, 6))})
GROUP BY label, n, term QUALIFY rank <= if(label = 0 AND n >= 3, 50, 20)"""

REVIEW_COUNT_VECTORS = f"""
WITH reviews AS MATERIALIZED ({_LEMMATISED}), counts AS MATERIALIZED (
    SELECT review_id, split, n, term, count(*) AS occurrences
    FROM ({_NGRAMS.format(n=1, tokens="lemmas")}
          UNION ALL {_NGRAMS.format(n=2, tokens="lemmas")}
          UNION ALL {_NGRAMS.format(n=3, tokens="long_words")})
    GROUP BY ALL
), chosen AS (
    SELECT n, term FROM counts WHERE split = 'train' GROUP BY n, term HAVING count(*) >= 10
    QUALIFY row_number() OVER (PARTITION BY n ORDER BY sum(occurrences) DESC, term) <= 500
)
SELECT review_id, n, term,
       (dense_rank() OVER (PARTITION BY n ORDER BY term) - 1)::INT AS term_index,
       split, occurrences
FROM counts JOIN chosen USING (n, term)"""

REVIEW_TFIDF = f"""
WITH reviews AS MATERIALIZED ({_CLEANED}), counts AS MATERIALIZED (
    SELECT review_id, split, term, count(*) AS occurrences
    FROM ({" UNION ALL ".join(_NGRAMS.format(n=n, tokens="long_words") for n in (1, 2, 3))})
    GROUP BY ALL
), chosen AS (
    SELECT term,
           ln((SELECT 1 + count(label) FROM reviews WHERE split = 'train') / (1 + count(*))) + 1
               AS idf
    FROM counts WHERE split = 'train' GROUP BY term HAVING count(*) >= 10
    ORDER BY sum(occurrences) DESC, term LIMIT 10000
)
SELECT review_id, term, split, idf,
       occurrences * idf / sqrt(sum((occurrences * idf) ^ 2) OVER (PARTITION BY review_id)) AS tfidf
FROM counts JOIN chosen USING (term)"""

REVIEW_RATING_COUNTS = f"""
SELECT rating, label, count(*) AS n_reviews, count(DISTINCT movie) AS n_movies
FROM ({_CLEANED}) GROUP BY ALL"""

REVIEW_LENGTH_HISTOGRAM = f"""
WITH lengths AS ({_LENGTHS}), spans AS (
    SELECT measure, min(value) AS low, max(value) - low AS width,
           unnest(range(if(width = 0, 1, 10)))::INT AS bin
    FROM lengths GROUP BY measure
), bins AS (
    SELECT measure, bin, low + width * bin / 10 AS lo, low + width * (bin + 1) / 10 AS hi FROM spans
)
SELECT bins.*, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative
FROM bins LEFT JOIN lengths ON lengths.measure = bins.measure
    AND value >= lo - 1e-9 AND (value < hi - 1e-9 OR bin = 9 OR lo = hi)
GROUP BY ALL"""
