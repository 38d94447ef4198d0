SELECT
    technique,
    count(*) AS commands,
    count(DISTINCT session) AS sessions,
    count(DISTINCT src_ip) AS ips
FROM command_events JOIN (SELECT DISTINCT input, technique FROM rule_matches) USING (input)
GROUP BY technique
