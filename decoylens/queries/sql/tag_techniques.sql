SELECT session, ts, src_ip, input, technique, phase
FROM command_events JOIN rule_matches USING (input)
