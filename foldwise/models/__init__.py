"""Models fitted in passes over a DataFrame. Only fixed-size state is collected to the driver."""
