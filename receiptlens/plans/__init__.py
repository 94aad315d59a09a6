"""Plans: the typed models, the brand leaderboard, the audit and diagnostics."""
