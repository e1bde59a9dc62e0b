"""DataFrame-to-DataFrame operators: cleaning, hourly tables, segments, mining,
recommendation, evaluation, forecasting and reports."""
