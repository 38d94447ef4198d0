SELECT * FROM whole_chains
