"""Plans: the account table, report pack and daily run, wired from the exports."""
