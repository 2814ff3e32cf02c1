SELECT * FROM bonus_ranks WHERE length(name) <= 2048
