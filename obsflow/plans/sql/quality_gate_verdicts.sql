SELECT * FROM batch_verdicts
