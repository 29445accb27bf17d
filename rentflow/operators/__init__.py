"""DataFrame-to-DataFrame operators; none of them collects table data to the driver."""
