-- Each distinct command text with each technique and phase that it shows.
SELECT DISTINCT input, technique, phase
FROM (SELECT DISTINCT input FROM ssh_events) JOIN technique_rules ON regexp_matches(input, pattern)
