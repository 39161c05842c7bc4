"""Long-running stream jobs: word counts over socket or topic lines, report
cleaning with archive and republish, relays and topic tails.  The
transforms are the same column functions the batch jobs use."""
