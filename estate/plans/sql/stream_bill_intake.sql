-- Bills taken in by the stream once the whole table has arrived: the same rows as the batch intake.
{{append_bills}}
