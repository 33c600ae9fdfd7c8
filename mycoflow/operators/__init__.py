"""DataFrame-to-DataFrame operators. None of them collects table rows to the driver."""
