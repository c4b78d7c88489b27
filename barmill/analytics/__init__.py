"""Market analytics built on the bars and the daily report. Prices are not rounded or adjusted."""
