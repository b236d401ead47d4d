-- The tokens of the column body.
list_filter({{letter_runs}}, lambda run: length(run) >= 5 AND run NOT IN (
    'about', 'because', 'deleted', 'other', 'really', 'removed', 'still', 'their', 'these',
    'those', 'where'
))
