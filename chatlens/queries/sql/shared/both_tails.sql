-- Twice the integral of the t density from abs(t_value) upwards, on a logarithmic grid.
2 / 16 * list_sum(list_transform(range(-640, 640), lambda i: exp(
    i / 16 + lgamma((dof + 1) / 2) - lgamma(dof / 2) - ln(dof * pi()) / 2
    - (dof + 1) / 2 * ln(1 + pow(abs(t_value) + exp(i / 16), 2) / dof))))
