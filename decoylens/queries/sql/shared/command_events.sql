-- Typed commands.
SELECT * FROM dated_events WHERE eventid = 'cowrie.command.input'
