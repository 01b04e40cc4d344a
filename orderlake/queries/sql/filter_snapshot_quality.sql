SELECT * FROM loadable
