WITH used AS (SELECT DISTINCT year, subreddit, unnest(tokens) AS word FROM ({{kept_comments}}))
SELECT this.year, this.subreddit,
    count(*) FILTER (used.year = this.year) AS distinct_words,
    count(DISTINCT word) - count(DISTINCT word) FILTER (used.year < this.year) AS first_time_words,
    count(DISTINCT word) AS words_so_far
FROM (SELECT DISTINCT year, subreddit FROM used) AS this
JOIN used ON used.subreddit = this.subreddit AND used.year <= this.year
GROUP BY this.year, this.subreddit
