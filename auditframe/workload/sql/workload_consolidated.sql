SELECT employee, aspect, volume, category FROM {{workload/readings}}
