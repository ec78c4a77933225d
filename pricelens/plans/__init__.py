"""Jobs with side effects: staged writes, ledgers, resumable loads, merges."""
