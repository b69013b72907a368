SELECT * FROM hand_counts_after_merge
