"""Column expressions that run entirely in the JVM. Those used in views are provided as SQL strings."""
