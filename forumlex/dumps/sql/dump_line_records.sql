SELECT file_name, line_no, well_formed, subreddit, body, score, year
FROM ({{parsed_lines}})
WHERE is_data
