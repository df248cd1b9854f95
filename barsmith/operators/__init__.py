"""DataFrame-in, DataFrame-out operators. Each composes with
``DataFrame.transform`` and leaves planning to Catalyst."""
